SELECT coalesce(s.owner_id, d.owner_id) AS owner_id,
       coalesce(s.book, d.book) AS book,
       coalesce(s.entry_no, d.entry_no) AS entry_no,
       CASE WHEN d.owner_id IS NULL THEN 'missing'
            WHEN s.owner_id IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(
           ',',
           if(s.quantity IS DISTINCT FROM d.quantity, 'quantity', NULL),
           if(s.memo IS DISTINCT FROM d.memo, 'memo', NULL),
           if(s.posted_on IS DISTINCT FROM d.posted_on, 'posted_on', NULL)
       ) END AS changed_columns
FROM source_entries s
FULL JOIN dest_entries d
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
WHERE changed_columns IS DISTINCT FROM ''
