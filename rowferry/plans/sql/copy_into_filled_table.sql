SELECT * FROM dest_rows
UNION ALL
SELECT *, NULL FROM source_rows ANTI JOIN dest_rows USING (row_key)
