SELECT * FROM dest_entries d
ANTI JOIN source_entries s
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
UNION ALL
SELECT owner_id, book, entry_no, NULL, memo, NULL FROM source_entries
