SELECT job_name, message, CAST(0 AS BIGINT) AS stored_rows
FROM (VALUES
    ('anonymous', 'Anonymous column at position: 1'),
    ('struct', 'Unsupported column type in position: 1: STRUCT'),
    ('struct_array', 'Unsupported array column value type in position: 1: STRUCT'),
    ('struct_key', 'Unsupported key column type in position: 1: STRUCT'),
    ('array_key', 'Unsupported key column type in position: 1: ARRAY'),
    ('json_key', 'Unsupported key column type in position: 1: JSON')
) AS aborted(job_name, message)
UNION ALL
SELECT 'valid', NULL, count(*) FROM typed_rows
