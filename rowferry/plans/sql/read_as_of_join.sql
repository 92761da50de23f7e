WITH past AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts
    FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
),
past_owners AS (
    SELECT * FROM owner_versions
    WHERE commit_ts <= TIMESTAMPTZ '2022-01-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
)
SELECT row_key, amount, p.owner_id, owner_name, home_zone, o.owner_id IS NOT NULL AS owner_found
FROM past p
LEFT JOIN past_owners o ON o.owner_id = p.owner_id
