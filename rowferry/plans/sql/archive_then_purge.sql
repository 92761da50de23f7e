WITH expired AS (
    SELECT * FROM source_entries WHERE posted_on < DATE '2021-01-01'
),
archive AS (
    SELECT * FROM dest_entries
    UNION ALL
    SELECT * FROM expired s
    ANTI JOIN dest_entries d
        ON s.owner_id = d.owner_id
        AND s.book IS NOT DISTINCT FROM d.book
        AND s.entry_no IS NOT DISTINCT FROM d.entry_no
)
SELECT 'archive' AS stored_in, * FROM archive
UNION ALL
SELECT 'source', * FROM (FROM source_entries EXCEPT (FROM expired INTERSECT FROM archive))
