SELECT row_key, commit_ts AS valid_from,
       lead(commit_ts) OVER (PARTITION BY row_key ORDER BY commit_ts) AS valid_to,
       row_value, owner_id, amount, row_state
FROM (SELECT DISTINCT * FROM source_versions)
QUALIFY NOT is_deleted
