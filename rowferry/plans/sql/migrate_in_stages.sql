WITH present AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts FROM source_rows
),
past AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
),
after_0 AS (SELECT row_key, row_value, owner_id, amount, row_state, commit_ts FROM dest_rows),
after_1 AS (FROM after_0 UNION ALL FROM past ANTI JOIN after_0 USING (row_key)),
after_2 AS (FROM after_1 UNION ALL FROM present ANTI JOIN after_1 USING (row_key)),
newer AS (
    SELECT p.* FROM present p JOIN after_2 d USING (row_key)
    WHERE d.commit_ts IS NULL OR p.commit_ts > d.commit_ts
),
after_3 AS (FROM newer UNION ALL FROM after_2 ANTI JOIN newer USING (row_key)),
after_4 AS (FROM after_3 SEMI JOIN present USING (row_key)),
states AS (
    SELECT 1 AS job_no, * FROM after_1 UNION ALL SELECT 2, * FROM after_2
    UNION ALL SELECT 3, * FROM after_3 UNION ALL SELECT 4, * FROM after_4
    UNION ALL SELECT 5, * FROM after_4
),
jobs(job_no, attempted, failed) AS (
    SELECT 1, count(*), count(d.row_key) FROM past LEFT JOIN after_0 d USING (row_key)
    UNION ALL SELECT 2, count(*), count(d.row_key) FROM present LEFT JOIN after_1 d USING (row_key)
    UNION ALL SELECT 3, count(*), 0 FROM newer
    UNION ALL SELECT 4, count(*), 0 FROM after_3 ANTI JOIN present USING (row_key)
    UNION ALL SELECT 5, 0, 0
),
wanted AS (SELECT unnest([1, 2, 3, 4, 5]) AS job_no, * FROM present),
unequal AS ((FROM states EXCEPT FROM wanted) UNION ALL (FROM wanted EXCEPT FROM states))
SELECT *,
       (SELECT count(*) FROM states s WHERE s.job_no = jobs.job_no) AS rows_after,
       (SELECT count(DISTINCT row_key) FROM unequal u WHERE u.job_no = jobs.job_no) AS differing_keys
FROM jobs
