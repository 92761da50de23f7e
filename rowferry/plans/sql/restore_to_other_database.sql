WITH past AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts
    FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
)
SELECT * FROM dest_rows ANTI JOIN past USING (row_key)
UNION ALL
SELECT *, NULL FROM past
