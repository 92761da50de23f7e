WITH newer AS (
    SELECT s.*, d.dest_note
    FROM source_rows s
    LEFT JOIN dest_rows d ON d.row_key = s.row_key
    WHERE d.commit_ts IS NULL OR s.commit_ts > d.commit_ts
)
SELECT * FROM newer
UNION ALL
SELECT * FROM dest_rows ANTI JOIN newer USING (row_key)
