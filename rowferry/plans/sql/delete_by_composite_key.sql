SELECT * FROM dest_entries
ANTI JOIN purge_requests
    ON owner_id = holder_id
    AND book IS NOT DISTINCT FROM ledger
    AND entry_no IS NOT DISTINCT FROM seq_no
