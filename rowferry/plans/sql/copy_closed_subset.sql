WITH RECURSIVE links AS (
    SELECT owner_id, unnest([parent_id, merged_into]) AS target FROM owners
),
walks AS (
    SELECT owner_id, CAST(0 AS BIGINT) AS hops, [owner_id] AS visited
    FROM owners
    WHERE home_zone = 'kelmoor'
    UNION ALL
    SELECT target, hops + 1, list_append(visited, target)
    FROM walks
    JOIN links USING (owner_id)
    JOIN owners o ON o.owner_id = target
    WHERE NOT list_contains(visited, target) AND home_zone IS DISTINCT FROM 'kelmoor'
)
SELECT owner_id, min(hops) AS hops,
       (SELECT count(*) FROM source_rows r WHERE r.owner_id = w.owner_id) AS rows_copied
FROM walks w
GROUP BY owner_id
