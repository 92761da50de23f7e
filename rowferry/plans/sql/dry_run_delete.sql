SELECT 'delete(dest_entries{[' || coalesce(CAST(holder_id AS VARCHAR), 'NULL')
       || ',' || replace(replace(coalesce(ledger, 'NULL'), chr(10), '\n'), chr(13), '\r')
       || ',' || coalesce(CAST(seq_no AS VARCHAR), 'NULL') || ']})' AS line
FROM purge_requests
