WITH names AS (
    SELECT unnest(['row_value', 'owner_id', 'amount', 'row_state', 'commit_ts']) AS column_name,
           unnest(range(5)) AS column_no
),
cells AS (
    SELECT row_key,
           unnest(range(5)) AS column_no,
           unnest([
               s.row_value, s.owner_id::VARCHAR, s.amount::VARCHAR, s.row_state,
               s.commit_ts::VARCHAR
           ]) AS ours,
           unnest([
               d.row_value, d.owner_id::VARCHAR, d.amount::VARCHAR, d.row_state,
               d.commit_ts::VARCHAR
           ]) AS theirs
    FROM source_rows s
    JOIN dest_rows d USING (row_key)
)
SELECT column_name, count(row_key) AS shared_keys,
       count(row_key) FILTER (ours IS NOT DISTINCT FROM theirs) AS same,
       count(*) FILTER (ours IS NULL AND theirs IS NOT NULL) AS source_null,
       count(*) FILTER (ours IS NOT NULL AND theirs IS NULL) AS dest_null,
       count(*) FILTER (ours <> theirs) AS different
FROM names
LEFT JOIN cells USING (column_no)
GROUP BY column_name
