SELECT 'insert(dest_rows{row_key=' || row_key || ',row_value='
       || replace(replace(coalesce(row_value, 'NULL'), chr(10), '\n'), chr(13), '\r')
       || '})' AS line
FROM source_rows
