-- DuckDB's own check lets trailing commas, NaN and infinities through.
SELECT stage_id, if(valid, 'APPLIED', 'INVALID_VALUE') AS outcome,
       if(valid, json_text, NULL) AS json_text
FROM (
    SELECT stage_id, json_text,
           json_text IS NULL OR json_valid(json_text) AND NOT regexp_matches(
               regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) AS valid
    FROM staged_rows
)
