SELECT holder_id AS owner_id, ledger AS book, seq_no AS entry_no FROM purge_requests
