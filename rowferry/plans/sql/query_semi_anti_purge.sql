SELECT e.* FROM dest_entries e JOIN owners o ON o.owner_id = e.owner_id WHERE closed_on IS NULL
