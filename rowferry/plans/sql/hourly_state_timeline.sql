WITH hours AS (
    SELECT TIMESTAMPTZ '2021-12-28 00:00:00+00' + to_hours(n) AS read_ts FROM range(169) AS t(n)
),
live AS (
    SELECT amount, commit_ts,
           coalesce(
               lead(commit_ts) OVER (PARTITION BY row_key ORDER BY commit_ts), 'infinity'
           ) AS ends_at
    FROM (SELECT DISTINCT * FROM source_versions)
    QUALIFY NOT is_deleted
)
SELECT read_ts, count(commit_ts) AS live_rows, coalesce(sum(amount), 0) AS total_amount
FROM hours
LEFT JOIN live ON commit_ts <= read_ts AND read_ts < ends_at
GROUP BY read_ts
