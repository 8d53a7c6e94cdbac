SELECT l.loan_id, (SELECT count(DISTINCT f.fine_id) FROM loan_returns r JOIN fines f ON f.return_id = r.return_id
  WHERE r.loan_id = l.loan_id)::BIGINT AS fine_count
FROM (SELECT DISTINCT loan_id FROM loans) l
