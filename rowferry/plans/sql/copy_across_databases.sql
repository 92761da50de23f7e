SELECT s.*, d.dest_note FROM source_rows s LEFT JOIN dest_rows d USING (row_key)
UNION ALL
SELECT * FROM dest_rows ANTI JOIN source_rows USING (row_key)
