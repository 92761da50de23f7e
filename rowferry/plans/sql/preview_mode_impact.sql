WITH totals AS (
    SELECT count(*) AS attempted,
           count(DISTINCT s.row_key) - count(DISTINCT d.row_key) AS new_keys,
           count(DISTINCT d.row_key) AS known_keys,
           count(*) - count(s.row_key) AS null_rows,
           count(*) - count(d.row_key) AS unmatched_rows
    FROM staged_rows s
    LEFT JOIN dest_rows d ON d.row_key = s.row_key
),
modes AS (
    SELECT *, unnest(['INSERT', 'UPDATE', 'INSERT_OR_UPDATE', 'REPLACE', 'DELETE']) AS write_mode
    FROM totals
)
SELECT write_mode, attempted,
       if(write_mode IN ('UPDATE', 'DELETE'), 0, new_keys) AS added,
       if(write_mode IN ('INSERT', 'DELETE'), 0, known_keys) AS overwritten,
       if(write_mode = 'DELETE', known_keys, 0) AS removed,
       CASE write_mode
           WHEN 'INSERT' THEN attempted - new_keys
           WHEN 'UPDATE' THEN unmatched_rows
           WHEN 'DELETE' THEN 0
           ELSE null_rows
       END AS rejected,
       attempted - added - overwritten - removed - rejected AS no_effect,
       (SELECT count(*) FROM dest_rows) + added - removed AS rows_after
FROM modes
