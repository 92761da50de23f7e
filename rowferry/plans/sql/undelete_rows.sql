WITH deletions AS (
    SELECT row_key, max(commit_ts) AS deleted_at
    FROM source_versions
    WHERE is_deleted
      AND commit_ts >= TIMESTAMPTZ '2022-01-02 03:00:00+00'
      AND commit_ts < TIMESTAMPTZ '2022-01-02 04:00:00+00'
    GROUP BY row_key
)
SELECT row_key, row_value, owner_id, amount, row_state, commit_ts, deleted_at,
       if(row_key IN (SELECT row_key FROM source_rows), 'ALREADY_EXISTS', 'APPLIED') AS outcome
FROM source_versions
JOIN deletions USING (row_key)
WHERE NOT is_deleted AND commit_ts < deleted_at
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1
