SELECT e.owner_id, book, entry_no,
       if(o.owner_id IS NULL, 'PARENT_MISSING', 'PARENT_REJECTED') AS reason
FROM source_entries e
LEFT JOIN owners o ON o.owner_id = e.owner_id
WHERE home_zone IS NULL
