SELECT s.*, o.home_zone FROM source_rows s LEFT JOIN owners o ON o.owner_id = s.owner_id
