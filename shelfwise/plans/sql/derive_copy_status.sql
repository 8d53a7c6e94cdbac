SELECT c.copy_id,
  CASE WHEN EXISTS (SELECT 1 FROM loans l WHERE l.copy_id = c.copy_id
    AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id))
  THEN 'on_loan' ELSE 'available' END AS status
FROM copies c
