WITH past_rows AS (
    SELECT * FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1
),
past_owners AS (
    SELECT * FROM owner_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY commit_ts DESC) = 1
)
SELECT 'source_rows' AS table_name, row_key, row_value, owner_id, amount, row_state, commit_ts
FROM past_rows
WHERE NOT is_deleted
UNION ALL BY NAME
SELECT 'owners' AS table_name, p.owner_id, p.owner_name, p.home_zone,
       o.contact, o.closed_on, o.parent_id, o.merged_into
FROM past_owners p
LEFT JOIN owners o USING (owner_id)
WHERE NOT is_deleted
