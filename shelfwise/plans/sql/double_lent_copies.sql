SELECT l.copy_id, count(DISTINCT l.loan_id)::BIGINT AS open_loans
FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id)
GROUP BY l.copy_id HAVING count(DISTINCT l.loan_id) >= 2
