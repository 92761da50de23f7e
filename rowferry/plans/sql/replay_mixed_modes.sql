WITH changes AS (
    SELECT s.stage_id, s.row_key, s.row_value, s.write_mode,
           coalesce(
               last_value(nullif(write_mode, 'UPDATE') IGNORE NULLS) OVER (
                   PARTITION BY s.row_key ORDER BY stage_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) <> 'DELETE',
               d.row_key IS NOT NULL
           ) AS present
    FROM staged_rows s
    LEFT JOIN dest_rows d ON d.row_key = s.row_key
    WHERE s.row_key IS NOT NULL
      AND write_mode IN ('INSERT', 'UPDATE', 'INSERT_OR_UPDATE', 'REPLACE', 'DELETE')
),
final AS (
    SELECT *, bool_or(write_mode IN ('REPLACE', 'DELETE')) OVER (PARTITION BY row_key) AS wiped
    FROM changes
    WHERE write_mode <> if(present, 'INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY stage_id DESC) = 1
)
SELECT * FROM dest_rows ANTI JOIN final USING (row_key)
UNION ALL
SELECT f.row_key, f.row_value, d.owner_id, d.amount, d.row_state, d.commit_ts, d.dest_note
FROM final f
LEFT JOIN dest_rows d ON d.row_key = if(wiped, NULL, f.row_key)
WHERE write_mode <> 'DELETE'
