SELECT typed_id, boolean_col, int64_col, numeric_col, float64_col, string_col, bytes_col,
       timestamp_col, date_col, null_col
FROM typed_rows
