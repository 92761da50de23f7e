WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               time_text,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
               || '(\.[0-9]{1,9})?(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))'
           ) THEN TRY_CAST(regexp_replace(time_text, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
           END AS parsed_time
    FROM staged_rows
)
SELECT stage_id,
       CASE WHEN row_key IS NULL THEN 'row_key'
            WHEN length(row_value) > 200 THEN 'row_value'
            WHEN NOT regexp_full_match(amount_text, '[+-]?[0-9]{1,29}(\.[0-9]{1,9})?') THEN 'amount'
            WHEN time_text IS NOT NULL AND parsed_time IS NULL THEN 'commit_ts' END AS bad_column,
       if(bad_column IS NULL, TRY_CAST(amount_text AS DECIMAL(38, 9)), NULL) AS amount,
       if(bad_column IS NULL, parsed_time, NULL) AS commit_ts
FROM parsed
