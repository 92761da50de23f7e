SELECT s.owner_id, s.book, s.entry_no, s.quantity, d.memo, d.posted_on
FROM source_entries s
LEFT JOIN dest_entries d
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
UNION ALL
SELECT * FROM dest_entries d
ANTI JOIN source_entries s
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
