WITH requests AS (
    SELECT request_id, row_key,
           CASE WHEN regexp_full_match(
               read_timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
               || '(\.[0-9]{1,9})?(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))'
           )
           THEN TRY_CAST(regexp_replace(read_timestamp, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
           END AS read_at
    FROM restore_requests
),
answers AS (
    SELECT request_id, r.row_key, v.row_value, v.amount, v.commit_ts,
           CASE WHEN read_at IS NULL THEN 'malformed'
                WHEN read_at < TIMESTAMPTZ '2021-12-28 00:00:00+00' THEN 'outside_window'
                WHEN read_at > TIMESTAMPTZ '2022-01-04 00:00:00+00' THEN 'outside_window'
                WHEN v.row_key IS NULL THEN 'not_found'
                WHEN v.is_deleted THEN 'deleted'
                ELSE 'restored' END AS outcome
    FROM requests r
    ASOF LEFT JOIN source_versions v ON r.row_key = v.row_key AND r.read_at >= v.commit_ts
)
SELECT request_id, row_key, outcome,
       if(outcome = 'restored', row_value, NULL) AS row_value,
       if(outcome = 'restored', amount, NULL) AS amount,
       if(outcome = 'restored', commit_ts, NULL) AS commit_ts
FROM answers
