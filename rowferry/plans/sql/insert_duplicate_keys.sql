SELECT stage_id, row_key,
       CASE WHEN NOT valid THEN 'INVALID_VALUE'
            WHEN row_key IN (SELECT row_key FROM dest_rows) THEN 'ALREADY_EXISTS'
            WHEN stage_id > min(stage_id) OVER (PARTITION BY row_key, valid) THEN 'DUPLICATE_KEY'
            ELSE 'APPLIED' END AS outcome
FROM (
    SELECT *, row_key IS NOT NULL AND coalesce(length(row_value), 0) <= 200 AS valid
    FROM staged_rows
)
