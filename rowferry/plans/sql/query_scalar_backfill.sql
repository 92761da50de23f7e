SELECT row_key,
       coalesce(
           nullif(
               translate(
                   trim(row_state, ' ' || chr(9)),
                   'abcdefghijklmnopqrstuvwxyz',
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
               ),
               ''
           ),
           'UNKNOWN'
       ) AS state_code,
       substring(row_value, 1, 20) AS value_head,
       CAST(date_trunc('month', timezone('UTC', commit_ts)) AS DATE) AS commit_month,
       CAST(timezone('UTC', commit_ts) AS DATE) + 90 AS expires_on,
       CAST(round(amount, 2) AS DECIMAL(38, 2)) AS amount_rounded
FROM source_rows
