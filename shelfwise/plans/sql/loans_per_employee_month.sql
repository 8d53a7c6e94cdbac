SELECT date_trunc('month', loan_date)::DATE AS month, employee_id, count(DISTINCT loan_id)::BIGINT AS loans
FROM loans GROUP BY 1, 2
