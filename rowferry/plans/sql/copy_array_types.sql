SELECT typed_id, boolean_array, int64_array, numeric_array, float64_array, string_array,
       json_array, bytes_array, timestamp_array, date_array
FROM typed_rows
