SELECT DISTINCT l.loan_id, l.member_id, l.copy_id, l.due_date,
  (DATE '2026-11-01' - l.due_date)::INT AS days_overdue,
  ((DATE '2026-11-01' - l.due_date) * 1.00)::DECIMAL(10,2) AS accrued
FROM loans l
WHERE l.due_date < DATE '2026-11-01'
  AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id)
