SELECT CASE WHEN NOT valid THEN 'INVALID_VALUE'
            WHEN NOT present THEN 'NOT_FOUND'
            WHEN stage_id < last_id THEN 'SUPERSEDED'
            ELSE 'APPLIED' END AS outcome,
       count(*) AS changes
FROM (
    SELECT stage_id, row_key IN (SELECT row_key FROM dest_rows) AS present,
           row_key IS NOT NULL AND coalesce(length(row_value), 0) <= 200 AS valid,
           max(stage_id) OVER (PARTITION BY row_key, valid) AS last_id
    FROM staged_rows
)
GROUP BY 1
