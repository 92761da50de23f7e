SELECT coalesce(s.row_key, d.row_key) AS row_key,
       CASE WHEN d.row_key IS NULL THEN 'inserted'
            WHEN s.row_key IS NULL THEN 'deleted'
            WHEN (s.row_value, s.owner_id, s.amount, s.row_state, s.commit_ts)
                IS DISTINCT FROM (d.row_value, d.owner_id, d.amount, d.row_state, d.commit_ts)
                THEN 'updated'
            ELSE 'unchanged' END AS action,
       s.* EXCLUDE (row_key),
       if(s.row_key IS NULL, NULL, d.dest_note) AS dest_note
FROM source_rows s
FULL JOIN dest_rows d ON d.row_key = s.row_key
