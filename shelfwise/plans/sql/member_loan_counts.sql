SELECT m.member_id, (SELECT count(DISTINCT l.loan_id) FROM loans l WHERE l.member_id = m.member_id)::BIGINT AS loan_count
FROM members m
