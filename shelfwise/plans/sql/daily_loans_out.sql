WITH days AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2026-10-31', INTERVAL 1 DAY))::date AS day),
ends AS (SELECT loan_id, min(return_date) AS ended FROM loan_returns GROUP BY loan_id),
l AS (SELECT DISTINCT loans.loan_id, loan_date, due_date, ended,
             CASE WHEN ends.loan_id IS NULL THEN DATE '9999-01-01' ELSE ended END AS until
      FROM loans LEFT JOIN ends USING (loan_id))
SELECT day, count(*) FILTER (loan_date = day) AS lent, count(*) FILTER (ended = day) AS returned,
       count(*) FILTER (loan_date <= day AND until > day) AS out,
       count(*) FILTER (loan_date <= day AND until > day AND due_date < day) AS overdue
FROM days CROSS JOIN l GROUP BY day
