WITH RECURSIVE
held AS (
    SELECT member_id, 'email' AS kind, lower(trim(email)) AS value FROM members
    UNION
    SELECT member_id, 'tax_id', ltrim(regexp_replace(tax_id, '[^0-9]', '', 'g'), '0') FROM members
),
linked AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value AND a.value <> '' AND a.member_id <> b.member_id
),
reached AS (
    SELECT one, other FROM linked
    UNION
    SELECT r.one, l.other FROM reached r JOIN linked l ON l.one = r.other
)
SELECT one AS member_id, min(other) AS group_id, count(*) AS accounts
FROM reached
GROUP BY one
