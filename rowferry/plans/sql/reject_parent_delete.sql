SELECT owner_id, 'CHILD_EXISTS' AS reason
FROM owners
SEMI JOIN source_entries USING (owner_id)
WHERE closed_on IS NOT NULL
