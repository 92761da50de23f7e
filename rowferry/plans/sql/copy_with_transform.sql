SELECT *
FROM (
    SELECT TRY_CAST(CAST(row_key AS HUGEINT) * 100 AS BIGINT) AS row_key,
           replace(row_value, 'World', 'Jupiter') AS row_value
    FROM source_rows
)
WHERE row_key IS NOT NULL
