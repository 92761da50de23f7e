WITH lines AS (
    SELECT run_id, log_kind = 'report' AS reported,
           regexp_matches(log_line, '^(insert|update|insert_or_update|replace|delete)\(')
               AND ends_with(log_line, '})') AS whole,
           log_line,
           row_number() OVER (PARTITION BY run_id, log_kind, log_line) AS copy_no
    FROM log_lines
    WHERE log_kind IN ('report', 'failure')
)
SELECT run_id,
       count(*) FILTER (whole AND reported) AS attempted,
       count(*) FILTER (whole AND NOT reported) AS failed,
       count(*) FILTER (whole AND reported AND alone) AS applied,
       count(*) FILTER (whole AND NOT reported AND alone) AS unreported,
       count(*) FILTER (NOT whole) AS broken
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, log_line, copy_no) = 1 AS alone FROM lines)
GROUP BY run_id
