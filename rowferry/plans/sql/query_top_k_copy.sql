SELECT * FROM source_rows WHERE amount IS NOT NULL ORDER BY amount DESC, row_key LIMIT 100
