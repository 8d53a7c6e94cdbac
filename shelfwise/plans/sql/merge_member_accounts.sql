WITH mail AS (SELECT member_id, nullif(lower(trim(email, ' ')), '') AS mail FROM members),
first AS (SELECT mail, min(member_id) AS survivor_id FROM mail WHERE mail IS NOT NULL GROUP BY mail),
places AS (SELECT member_id, coalesce(survivor_id, member_id) AS survivor_id FROM mail LEFT JOIN first USING (mail)),
lent AS (SELECT member_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY member_id)
SELECT member_id, survivor_id, CASE WHEN member_id = survivor_id THEN 0 ELSE coalesce(loans, 0) END::BIGINT AS moved_loans
FROM places LEFT JOIN lent USING (member_id)
