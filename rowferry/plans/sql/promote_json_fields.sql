SELECT typed_id,
       if(json_type(doc, '$.kind') = 'VARCHAR', doc ->> '$.kind', NULL) AS json_kind,
       if(
           json_type(doc, '$.size') IN ('BIGINT', 'UBIGINT'),
           TRY_CAST(doc ->> '$.size' AS BIGINT),
           NULL
       ) AS json_size,
       if(json_type(doc, '$.place.zone') = 'VARCHAR', doc ->> '$.place.zone', NULL) AS json_zone
FROM (SELECT typed_id, if(json_valid(json_col), json_col, NULL) AS doc FROM typed_rows)
