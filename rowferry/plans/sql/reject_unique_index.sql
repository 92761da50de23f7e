SELECT owner_id, contact, min(owner_id) OVER (PARTITION BY contact) AS kept_owner_id
FROM owners
WHERE contact IS NOT NULL
QUALIFY owner_id > kept_owner_id
