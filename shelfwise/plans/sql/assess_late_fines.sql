SELECT DISTINCT r.return_id, r.loan_id, (r.return_date - l.due_date)::INT AS days_late,
  ((r.return_date - l.due_date) * 1.00)::DECIMAL(10,2) AS amount
FROM loan_returns r JOIN loans l ON r.loan_id = l.loan_id
WHERE r.return_date IS NOT NULL AND r.return_date > l.due_date
