-- E-mails without an @ followed somewhere later by a dot.
SELECT DISTINCT member_id, email FROM members
WHERE email IS NOT NULL AND email <> '' AND NOT (email LIKE '%@%.%')
