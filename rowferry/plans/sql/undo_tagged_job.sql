WITH faults AS (
    SELECT row_key, min(commit_ts) AS first_fault, max(commit_ts) AS last_fault
    FROM source_versions
    WHERE txn_tag = 'reprice_job'
    GROUP BY row_key
),
images AS (
    SELECT v.* FROM source_versions v JOIN faults USING (row_key)
    WHERE commit_ts < first_fault
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
),
overwritten AS (
    SELECT row_key FROM source_versions JOIN faults USING (row_key)
    WHERE commit_ts > first_fault AND txn_tag IS DISTINCT FROM 'reprice_job'
),
decided AS (
    SELECT f.row_key, i.amount AS amount_before, s.amount,
           CASE WHEN i.row_key IS NULL THEN 'no_image'
                WHEN f.row_key IN (FROM overwritten) THEN 'conflict'
                WHEN s.commit_ts IS DISTINCT FROM last_fault THEN 'conflict'
                ELSE 'reverted' END AS outcome
    FROM faults f
    LEFT JOIN images i ON i.row_key = f.row_key
    LEFT JOIN source_rows s ON s.row_key = f.row_key
)
SELECT row_key, outcome, amount_before,
       if(outcome = 'reverted', amount_before, amount) AS amount_now
FROM decided
