SELECT * REPLACE (
    substring(owner_name, 1, 1) || '***' AS owner_name,
    sha256('test-copy:' || contact) AS contact
)
FROM owners
