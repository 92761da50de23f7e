SELECT unnest(['short_delete', 'long_delete', 'short_update']) AS job_name, holder_id, ledger,
       'KEY_MISMATCH' AS reason
FROM purge_requests
