WITH r AS (
  SELECT DISTINCT r.return_id, r.return_date, l.due_date
  FROM loan_returns r LEFT JOIN (SELECT DISTINCT loan_id, due_date FROM loans) l ON r.loan_id = l.loan_id),
f AS (SELECT return_id, count(DISTINCT fine_id) AS n FROM fines GROUP BY return_id),
j AS (SELECT r.return_id, r.return_date, r.due_date, f.n FROM r LEFT JOIN f ON r.return_id = f.return_id)
SELECT return_id, 'missing_fine' AS issue, 0::BIGINT AS fines FROM j WHERE return_date > due_date AND n IS NULL
UNION ALL
SELECT return_id, 'fine_not_late', n::BIGINT FROM j WHERE return_date <= due_date AND n IS NOT NULL
UNION ALL
SELECT return_id, 'multiple_fines', n::BIGINT FROM j WHERE n >= 2
