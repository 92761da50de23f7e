WITH named AS (
    SELECT TRY_CAST(
               regexp_extract(
                   log_line, '^(insert|update|insert_or_update|replace)\(dest\{key=(-?[0-9]+),', 2
               ) || regexp_extract(log_line, '^delete\(dest\{\[(-?[0-9]+)\]\}\)', 1)
               AS BIGINT
           ) AS row_key,
           count(*) AS failure_lines
    FROM log_lines
    WHERE log_kind = 'failure'
    GROUP BY 1
)
SELECT n.row_key, failure_lines,
       CASE WHEN s.row_key IS NOT NULL AND d.row_key IS NOT NULL THEN 'updated'
            WHEN s.row_key IS NOT NULL THEN 'inserted'
            WHEN d.row_key IS NOT NULL THEN 'deleted'
            ELSE 'none' END AS action,
       s.row_value
FROM named n
LEFT JOIN source_rows s ON s.row_key = n.row_key
LEFT JOIN dest_rows d ON d.row_key = n.row_key
WHERE n.row_key IS NOT NULL
