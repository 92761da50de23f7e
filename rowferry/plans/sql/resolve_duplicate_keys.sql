SELECT row_key, max(row_value) AS row_value,
       row_key IN (SELECT row_key FROM dest_rows) AS existed, count(*) - 1 AS superseded
FROM staged_rows
WHERE row_key IS NOT NULL
GROUP BY row_key
