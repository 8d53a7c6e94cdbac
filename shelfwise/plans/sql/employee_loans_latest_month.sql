SELECT e.name AS employee, count(DISTINCT l.loan_id)::BIGINT AS loans_processed
FROM loans l JOIN employees e ON l.employee_id = e.employee_id
WHERE date_trunc('month', l.loan_date) = (SELECT date_trunc('month', max(loan_date)) FROM loans)
GROUP BY e.name
ORDER BY loans_processed DESC, employee ASC
