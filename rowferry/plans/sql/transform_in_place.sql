SELECT * REPLACE (
    CASE WHEN row_state = 'open' THEN coalesce(try(amount * 100), amount) ELSE amount END AS amount
)
FROM source_rows
