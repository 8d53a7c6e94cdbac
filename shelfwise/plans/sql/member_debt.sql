WITH unpaid AS (
  SELECT DISTINCT f.fine_id, f.amount, l.member_id
  FROM fines f
  JOIN (SELECT DISTINCT return_id, loan_id FROM loan_returns) r ON f.return_id = r.return_id
  JOIN (SELECT DISTINCT loan_id, member_id FROM loans) l ON r.loan_id = l.loan_id
  WHERE f.paid = false)
SELECT u.member_id, count(*)::BIGINT AS unpaid_count, sum(u.amount)::DECIMAL(20,2) AS unpaid_total
FROM unpaid u JOIN members m ON u.member_id = m.member_id
GROUP BY u.member_id
