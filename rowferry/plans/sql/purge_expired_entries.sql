SELECT * FROM source_entries
QUALIFY posted_on IS NULL
    OR posted_on >= DATE '2021-01-01'
    OR row_number() OVER (
        PARTITION BY owner_id, book ORDER BY posted_on DESC NULLS LAST, entry_no DESC NULLS LAST
    ) = 1
