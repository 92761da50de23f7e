WITH loads AS (
    SELECT n, TIMESTAMPTZ '2021-12-28 00:00:00+00' + to_hours(n) AS hour_start,
           count(row_key) AS versions
    FROM range(168) AS t(n)
    LEFT JOIN (SELECT DISTINCT row_key, commit_ts FROM source_versions)
        ON epoch_us(commit_ts) // 3600000000
            = epoch_us(TIMESTAMPTZ '2021-12-28 00:00:00+00') // 3600000000 + n
    GROUP BY n
)
SELECT max(hour_start) AS hour_start, arg_max(versions, n) AS actual_load,
       median(CAST(versions AS DOUBLE)) FILTER (n < 144) AS predicted_load
FROM loads
GROUP BY n % 24
