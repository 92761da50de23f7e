WITH checked AS (
    SELECT *,
           coalesce(int64_col BETWEEN -2147483648 AND 2147483647, true)
           AND coalesce(numeric_col > -9999999999.995 AND numeric_col < 9999999999.995, true)
           AND coalesce(length(string_col) <= 100, true)
           AND coalesce(list_min(int64_array) >= -2147483648, true)
           AND coalesce(list_max(int64_array) <= 2147483647, true) AS fits
    FROM typed_rows
)
SELECT typed_id, if(fits, 'APPLIED', 'INVALID_VALUE') AS outcome,
       CAST(if(fits, int64_col, NULL) AS INTEGER) AS int64_col,
       CAST(round(if(fits, numeric_col, NULL), 2) AS DECIMAL(12, 2)) AS numeric_col,
       if(fits, string_col, NULL) AS string_col,
       CAST(if(fits, int64_array, NULL) AS INTEGER[]) AS int64_array
FROM checked
