SELECT m.member_id, EXISTS (
  SELECT 1 FROM fines f
  JOIN loan_returns r ON f.return_id = r.return_id
  JOIN loans l ON r.loan_id = l.loan_id
  WHERE l.member_id = m.member_id AND f.paid = false) AS has_unpaid_fines
FROM members m
