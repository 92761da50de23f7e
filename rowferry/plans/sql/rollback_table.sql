WITH past AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts
    FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
)
SELECT row_key, 'REPLACE' AS write_mode, * EXCLUDE (row_key)
FROM (FROM past EXCEPT FROM source_rows)
UNION ALL
SELECT row_key, 'DELETE', NULL, NULL, NULL, NULL, NULL
FROM source_rows ANTI JOIN past USING (row_key)
