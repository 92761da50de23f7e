SELECT d.* REPLACE (
    if(closed_on IS NULL, row_value, NULL) AS row_value,
    if(closed_on IS NULL, amount, NULL) AS amount,
    if(closed_on IS NULL, dest_note, NULL) AS dest_note
)
FROM dest_rows d
LEFT JOIN owners o ON o.owner_id = d.owner_id
