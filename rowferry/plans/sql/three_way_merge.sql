WITH base AS (
    SELECT row_key, row_value, owner_id, amount, row_state, commit_ts
    FROM source_versions
    WHERE commit_ts <= TIMESTAMPTZ '2021-12-30 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY commit_ts DESC) = 1 AND NOT is_deleted
),
sides AS (
    SELECT s, d,
           CASE WHEN s.row_value IS NOT DISTINCT FROM d.row_value THEN 'dest'
                WHEN b.row_key IS NULL THEN 'conflict'
                WHEN s.row_value IS NOT DISTINCT FROM b.row_value THEN 'dest'
                WHEN d.row_value IS NOT DISTINCT FROM b.row_value THEN 'source'
                ELSE 'conflict' END AS row_value_from,
           CASE WHEN s.owner_id IS NOT DISTINCT FROM d.owner_id THEN 'dest'
                WHEN b.row_key IS NULL THEN 'conflict'
                WHEN s.owner_id IS NOT DISTINCT FROM b.owner_id THEN 'dest'
                WHEN d.owner_id IS NOT DISTINCT FROM b.owner_id THEN 'source'
                ELSE 'conflict' END AS owner_id_from,
           CASE WHEN s.amount IS NOT DISTINCT FROM d.amount THEN 'dest'
                WHEN b.row_key IS NULL THEN 'conflict'
                WHEN s.amount IS NOT DISTINCT FROM b.amount THEN 'dest'
                WHEN d.amount IS NOT DISTINCT FROM b.amount THEN 'source'
                ELSE 'conflict' END AS amount_from,
           CASE WHEN s.row_state IS NOT DISTINCT FROM d.row_state THEN 'dest'
                WHEN b.row_key IS NULL THEN 'conflict'
                WHEN s.row_state IS NOT DISTINCT FROM b.row_state THEN 'dest'
                WHEN d.row_state IS NOT DISTINCT FROM b.row_state THEN 'source'
                ELSE 'conflict' END AS row_state_from
    FROM source_rows s
    JOIN dest_rows d ON d.row_key = s.row_key
    LEFT JOIN base b ON b.row_key = s.row_key
)
SELECT s.row_key AS row_key,
       if(row_value_from = 'source', s.row_value, d.row_value) AS row_value,
       if(owner_id_from = 'source', s.owner_id, d.owner_id) AS owner_id,
       if(amount_from = 'source', s.amount, d.amount) AS amount,
       if(row_state_from = 'source', s.row_state, d.row_state) AS row_state,
       concat_ws(
           ',',
           if(row_value_from = 'conflict', 'row_value', NULL),
           if(owner_id_from = 'conflict', 'owner_id', NULL),
           if(amount_from = 'conflict', 'amount', NULL),
           if(row_state_from = 'conflict', 'row_state', NULL)
       ) AS conflicts
FROM sides
