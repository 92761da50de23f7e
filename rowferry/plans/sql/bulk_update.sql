SELECT d.* REPLACE (
    if(s.row_key IS NULL, d.amount, s.amount) AS amount,
    if(s.row_key IS NULL, d.row_state, s.row_state) AS row_state
)
FROM dest_rows d
LEFT JOIN source_rows s ON s.row_key = d.row_key
