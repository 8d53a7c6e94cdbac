WITH late AS (
  SELECT DISTINCT l.loan_id, l.member_id, b.title, l.due_date,
         (DATE '2026-11-01' - l.due_date)::decimal(10,2) AS accrued
  FROM loans l LEFT JOIN copies c USING (copy_id) LEFT JOIN books b USING (book_id)
  WHERE l.due_date < DATE '2026-11-01' AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id))
SELECT m.member_id, m.name, m.phone, m.email, count(*) AS overdue_loans, sum(accrued)::decimal(20,2) AS accrued_total,
       list({'loan_id': loan_id, 'title': title, 'due_date': due_date, 'accrued': accrued} ORDER BY due_date, loan_id) AS items
FROM late JOIN members m USING (member_id) GROUP BY ALL
