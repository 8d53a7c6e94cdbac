SELECT date_trunc('month', return_date)::DATE AS month, count(*) AS fines, sum(amount)::DECIMAL(20, 2) AS charged,
       coalesce(sum(amount) FILTER (WHERE paid), 0)::DECIMAL(20, 2) AS paid,
       coalesce(sum(amount) FILTER (WHERE NOT paid), 0)::DECIMAL(20, 2) AS unpaid,
       coalesce(sum(amount) FILTER (WHERE paid IS NULL), 0)::DECIMAL(20, 2) AS unclear
FROM fines LEFT JOIN (SELECT DISTINCT return_id, return_date FROM loan_returns) USING (return_id)
GROUP BY 1
