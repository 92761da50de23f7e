WITH winners AS (
    SELECT row_key, row_value, TRY_CAST(amount_text AS DECIMAL(38, 9)) AS amount
    FROM staged_rows
    WHERE row_key IS NOT NULL
      AND coalesce(length(row_value), 0) <= 200
      AND (amount_text IS NULL OR regexp_full_match(amount_text, '[+-]?[0-9]{1,29}(\.[0-9]{1,9})?'))
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY stage_id DESC) = 1
)
SELECT * FROM dest_rows ANTI JOIN winners USING (row_key)
UNION ALL
SELECT w.row_key, w.row_value, d.owner_id, w.amount, d.row_state, d.commit_ts, d.dest_note
FROM winners w
LEFT JOIN dest_rows d ON d.row_key = w.row_key
