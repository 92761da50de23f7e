SELECT d.row_key,
       count(*) FILTER (
           v.commit_ts = d.commit_ts
           AND NOT v.is_deleted
           AND v.row_value IS NOT DISTINCT FROM d.row_value
           AND v.owner_id IS NOT DISTINCT FROM d.owner_id
           AND v.amount IS NOT DISTINCT FROM d.amount
           AND v.row_state IS NOT DISTINCT FROM d.row_state
       ) > 0 AS matches_version,
       count(v.row_key) FILTER (coalesce(v.commit_ts > d.commit_ts, true)) AS versions_behind,
       min(v.commit_ts) FILTER (coalesce(v.commit_ts > d.commit_ts, true)) AS stale_since
FROM dest_rows d
LEFT JOIN (SELECT DISTINCT * FROM source_versions) v ON v.row_key = d.row_key
GROUP BY d.row_key
