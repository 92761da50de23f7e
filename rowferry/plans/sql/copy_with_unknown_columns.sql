SELECT unnest(['report', 'failure']) AS log_kind,
       'insert(dest_rows{notkey='
       || coalesce(CAST(TRY_CAST(CAST(row_key AS HUGEINT) * 15 AS BIGINT) AS VARCHAR), 'NULL')
       || ',notvalue=hello})' AS line
FROM source_rows
