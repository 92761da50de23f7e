WITH RECURSIVE placed AS (
    SELECT owner_id, parent_id IS NULL AS rooted, CAST(0 AS BIGINT) AS wave
    FROM owners
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT owner_id FROM owners)
    UNION ALL
    SELECT o.owner_id, rooted, wave + 1 FROM owners o JOIN placed ON o.parent_id = placed.owner_id
)
SELECT owner_id,
       CASE WHEN rooted THEN 'APPLIED'
            WHEN NOT rooted THEN 'PARENT_MISSING'
            ELSE 'CYCLE' END AS outcome,
       if(rooted, wave, NULL) AS wave
FROM owners
LEFT JOIN placed USING (owner_id)
