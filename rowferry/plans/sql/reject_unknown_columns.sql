SELECT *, 'UNKNOWN_COLUMN' AS reason FROM dest_rows
