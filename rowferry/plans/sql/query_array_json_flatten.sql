WITH elements AS (
    SELECT typed_id, generate_subscripts(json_array, 1) - 1 AS element_no,
           unnest(json_array) AS element_text
    FROM typed_rows
)
SELECT typed_id, element_no, element_text,
       if(json_type(doc, '$.kind') = 'VARCHAR', doc ->> '$.kind', NULL) AS kind
FROM (SELECT *, if(json_valid(element_text), element_text, NULL) AS doc FROM elements)
