WITH o AS (
  SELECT l.copy_id, count(DISTINCT l.loan_id) AS n FROM loans l
  WHERE NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id)
  GROUP BY l.copy_id),
d AS (
  SELECT c.copy_id, c.status AS stored_status,
    CASE WHEN o.n IS NOT NULL THEN 'on_loan' ELSE 'available' END AS derived_status,
    coalesce(o.n, 0)::BIGINT AS open_loans
  FROM copies c LEFT JOIN o ON c.copy_id = o.copy_id)
SELECT * FROM d WHERE stored_status IS DISTINCT FROM derived_status
