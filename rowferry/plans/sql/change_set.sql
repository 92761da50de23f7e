SELECT 'REPLACE' AS write_mode, 'dest_rows' AS table_name, row_key, row_value FROM staged_rows
