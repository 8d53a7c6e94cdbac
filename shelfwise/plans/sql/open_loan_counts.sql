SELECT m.member_id, (SELECT count(DISTINCT l.loan_id) FROM loans l
  WHERE l.member_id = m.member_id
    AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id))::BIGINT AS open_loans
FROM members m
