WITH ordered AS (
  SELECT loan_id, member_id, copy_id, lead(loan_id) OVER w AS next_loan_id, lead(loan_date) OVER w AS return_date
  FROM (SELECT DISTINCT * FROM loans) WINDOW w AS (PARTITION BY copy_id ORDER BY loan_date, loan_id))
SELECT * FROM ordered WHERE next_loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan_returns)
