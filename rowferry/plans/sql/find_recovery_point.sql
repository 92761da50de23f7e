WITH versions AS (
    SELECT DISTINCT row_key, commit_ts, is_deleted, epoch_us(commit_ts) // 60000000 AS minute_no
    FROM source_versions
    WHERE commit_ts >= TIMESTAMPTZ '2021-12-28 00:00:00+00'
      AND commit_ts < TIMESTAMPTZ '2022-01-04 00:00:00+00'
),
heavy AS (
    SELECT minute_no, minute_no - row_number() OVER (ORDER BY minute_no) AS burst
    FROM versions
    GROUP BY minute_no
    HAVING count(*) * 10080 > 10 * (SELECT count(*) FROM versions)
)
SELECT to_timestamp(min(minute_no) * 60) AS burst_start,
       to_timestamp(max(minute_no) * 60 + 60) AS burst_end,
       count(*) AS versions,
       count(*) FILTER (is_deleted) AS deletes,
       count(DISTINCT row_key) AS keys_touched,
       min(commit_ts) - INTERVAL 1 MICROSECOND AS read_ts
FROM versions
JOIN heavy USING (minute_no)
GROUP BY burst
