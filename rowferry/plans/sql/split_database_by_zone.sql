SELECT home_zone, table_name, count(*) AS row_count, count(DISTINCT t.owner_id) AS owner_count
FROM (
    SELECT 'owners' AS table_name, owner_id FROM owners
    UNION ALL
    SELECT 'source_rows', owner_id FROM source_rows
    UNION ALL
    SELECT 'source_entries', owner_id FROM source_entries
) t
LEFT JOIN owners o ON o.owner_id = t.owner_id
GROUP BY home_zone, table_name
