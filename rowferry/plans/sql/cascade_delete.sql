WITH RECURSIVE doomed AS (
    SELECT owner_id, CAST(0 AS BIGINT) AS depth FROM owners WHERE closed_on IS NOT NULL
    UNION ALL
    SELECT o.owner_id, depth + 1
    FROM owners o
    JOIN doomed ON o.parent_id = doomed.owner_id
    WHERE o.closed_on IS NULL
)
SELECT owner_id, depth,
       (SELECT count(*) FROM source_rows r WHERE r.owner_id = d.owner_id) AS rows_deleted,
       (SELECT count(*) FROM source_entries e WHERE e.owner_id = d.owner_id) AS entries_deleted
FROM doomed d
