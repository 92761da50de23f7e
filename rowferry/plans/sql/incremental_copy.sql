WITH cutoffs AS (
    SELECT run, TIMESTAMPTZ '2021-12-28 00:00:00+00' + to_hours(24 * run) AS cutoff
    FROM range(8) AS runs(run)
),
states AS (
    SELECT * FROM source_versions JOIN cutoffs ON commit_ts <= cutoff
    QUALIFY row_number() OVER (PARTITION BY run, row_key ORDER BY commit_ts DESC) = 1
        AND NOT is_deleted
)
SELECT cutoff, row_key, 'INSERT_OR_UPDATE' AS write_mode, row_value, owner_id, amount, row_state,
       commit_ts
FROM states n
ANTI JOIN states p ON p.run + 1 = n.run AND p.row_key = n.row_key AND p.commit_ts = n.commit_ts
UNION ALL
SELECT cutoff + to_hours(24), row_key, 'DELETE', NULL, NULL, NULL, NULL, NULL
FROM states p
ANTI JOIN states n ON p.run + 1 = n.run AND p.row_key = n.row_key
WHERE run < 7
