SELECT s.owner_id, s.book, s.entry_no,
       if(d.owner_id IS NULL, 'APPLIED', 'ALREADY_EXISTS') AS outcome,
       if(d.owner_id IS NULL, s.quantity, d.quantity) AS quantity,
       if(d.owner_id IS NULL, s.memo, d.memo) AS memo,
       if(d.owner_id IS NULL, s.posted_on, d.posted_on) AS posted_on
FROM source_entries s
LEFT JOIN dest_entries d
    ON s.owner_id = d.owner_id
    AND s.book IS NOT DISTINCT FROM d.book
    AND s.entry_no IS NOT DISTINCT FROM d.entry_no
