WITH l AS (SELECT DISTINCT loan_id, member_id FROM loans),
open AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id)),
unpaid AS (
  SELECT DISTINCT f.fine_id, f.amount, l.member_id
  FROM fines f
  JOIN (SELECT DISTINCT return_id, loan_id FROM loan_returns) r ON f.return_id = r.return_id
  JOIN l ON r.loan_id = l.loan_id
  WHERE f.paid = false)
SELECT m.member_id, m.name,
  (SELECT count(*) FROM l WHERE l.member_id = m.member_id)::BIGINT AS loan_count,
  (SELECT count(*) FROM open o WHERE o.member_id = m.member_id)::BIGINT AS open_loans,
  coalesce((SELECT sum(amount) FROM unpaid u WHERE u.member_id = m.member_id), 0)::DECIMAL(20,2) AS unpaid_total,
  ((SELECT count(*) FROM open o WHERE o.member_id = m.member_id) < 3
   AND NOT EXISTS (SELECT 1 FROM unpaid u WHERE u.member_id = m.member_id)) AS eligible
FROM members m
