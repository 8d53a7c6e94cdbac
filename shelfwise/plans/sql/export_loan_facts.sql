WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT loan_id, min(return_date) AS return_date FROM loan_returns GROUP BY loan_id),
f AS (
  SELECT r.loan_id, sum(f.amount) AS fine_total
  FROM (SELECT DISTINCT return_id, loan_id FROM loan_returns) r
  JOIN fines f ON f.return_id = r.return_id
  GROUP BY r.loan_id)
SELECT l.loan_id, l.loan_date, l.due_date, l.member_id, l.copy_id, l.employee_id,
  c.book_id, b.title, cat.name AS category, r.return_date,
  (CASE WHEN r.return_date IS NULL THEN NULL ELSE greatest(r.return_date - l.due_date, 0) END)::INT AS days_late,
  coalesce(f.fine_total, 0)::DECIMAL(20,2) AS fine_total
FROM l
LEFT JOIN copies c ON l.copy_id = c.copy_id
LEFT JOIN books b ON c.book_id = b.book_id
LEFT JOIN categories cat ON b.category_id = cat.category_id
LEFT JOIN r ON l.loan_id = r.loan_id
LEFT JOIN f ON l.loan_id = f.loan_id
