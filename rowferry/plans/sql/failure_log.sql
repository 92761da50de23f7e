SELECT 'update(dest_rows{row_key=' || coalesce(CAST(row_key AS VARCHAR), 'NULL') || ',row_value='
       || replace(replace(coalesce(row_value, 'NULL'), chr(10), '\n'), chr(13), '\r')
       || '})' AS line
FROM staged_rows
WHERE row_key IS NULL OR row_key NOT IN (SELECT row_key FROM dest_rows) OR length(row_value) > 200
