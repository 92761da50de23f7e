SELECT 'both' AS side, * FROM (FROM source_entries INTERSECT FROM dest_entries)
UNION ALL
SELECT 'source_only', * FROM (FROM source_entries EXCEPT FROM dest_entries)
UNION ALL
SELECT 'dest_only', * FROM (FROM dest_entries EXCEPT FROM source_entries)
