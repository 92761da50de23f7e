WITH RECURSIVE survivors AS (
    SELECT owner_id, owner_id AS survivor FROM owners WHERE merged_into IS NULL
    UNION ALL
    SELECT o.owner_id, survivor FROM owners o JOIN survivors s ON o.merged_into = s.owner_id
)
SELECT row_key, r.owner_id AS old_owner_id, coalesce(survivor, r.owner_id) AS owner_id,
       CASE WHEN merged_into IS NULL THEN 'kept'
            WHEN survivor IS NULL THEN 'unresolved'
            ELSE 'repointed' END AS outcome
FROM source_rows r
LEFT JOIN owners o ON o.owner_id = r.owner_id
LEFT JOIN survivors s ON s.owner_id = r.owner_id
