SELECT date_trunc('month', loan_date)::DATE AS month, count(DISTINCT member_id)::BIGINT AS members
FROM loans GROUP BY 1
