WITH past AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts
    FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
)
SELECT s.* REPLACE (if(p.row_key IS NULL, s.amount, p.amount) AS amount)
FROM source_rows s
LEFT JOIN past p ON p.row_key = s.row_key
