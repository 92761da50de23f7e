WITH texts AS (
    SELECT typed_id,
           'typed_id=' || typed_id
           || ',boolean_col=' || coalesce(CAST(boolean_col AS VARCHAR), 'NULL')
           || ',numeric_col=' || coalesce(CAST(numeric_col AS VARCHAR), 'NULL')
           || ',json_col=' || coalesce(json_col, 'NULL')
           || ',bytes_col=' || coalesce(to_base64(bytes_col), 'NULL')
           || ',timestamp_col='
           || coalesce(strftime(timezone('UTC', timestamp_col), '%Y-%m-%dT%H:%M:%S.%fZ'), 'NULL')
           || ',date_col=' || coalesce(CAST(date_col AS VARCHAR), 'NULL')
           || ',int64_array='
           || coalesce(
               '[' || array_to_string(
                   [coalesce(CAST(x AS VARCHAR), 'NULL') FOR x IN int64_array], ','
               ) || ']',
               'NULL'
           )
           || ',string_array='
           || coalesce(
               '[' || array_to_string([coalesce(x, 'NULL') FOR x IN string_array], ',') || ']',
               'NULL'
           ) AS pairs
    FROM typed_rows
)
SELECT typed_id,
       'insert_or_update(typed_copy{' || replace(replace(pairs, chr(10), '\n'), chr(13), '\r')
       || '})' AS line
FROM texts
