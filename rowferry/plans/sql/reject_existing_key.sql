SELECT *, 'ALREADY_EXISTS' AS reason
FROM source_entries s
SEMI JOIN dest_entries d
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
