SELECT * FROM source_rows
