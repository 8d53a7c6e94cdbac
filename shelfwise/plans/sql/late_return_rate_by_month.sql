WITH r AS (
  SELECT DISTINCT r.return_id, r.return_date, l.due_date
  FROM loan_returns r JOIN (SELECT DISTINCT loan_id, due_date FROM loans) l ON r.loan_id = l.loan_id
  WHERE r.return_date IS NOT NULL)
SELECT date_trunc('month', return_date)::DATE AS month, count(*)::BIGINT AS returns,
  count(*) FILTER (WHERE return_date > due_date)::BIGINT AS late,
  (count(*) FILTER (WHERE return_date > due_date))::DOUBLE / count(*) AS late_share
FROM r GROUP BY 1
