SELECT member_id FROM members
WHERE member_id <> (SELECT member_id FROM loans ORDER BY loan_id DESC LIMIT 1)
ORDER BY member_id
