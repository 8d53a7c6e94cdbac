WITH l AS (SELECT DISTINCT loan_id, loan_date, copy_id FROM loans),
ends AS (SELECT loan_id, min(return_date) AS first_date FROM loan_returns GROUP BY loan_id),
d AS (
  SELECT l.loan_id, l.copy_id,
    CASE WHEN e.loan_id IS NULL THEN greatest(DATE '2026-11-01' - l.loan_date, 0)
         WHEN e.first_date IS NULL THEN 0
         ELSE greatest(e.first_date - l.loan_date, 0) END AS days
  FROM l LEFT JOIN ends e ON l.loan_id = e.loan_id)
SELECT c.copy_id, count(d.loan_id)::BIGINT AS loans, coalesce(sum(d.days), 0)::BIGINT AS days_on_loan
FROM copies c LEFT JOIN d ON c.copy_id = d.copy_id
GROUP BY c.copy_id
