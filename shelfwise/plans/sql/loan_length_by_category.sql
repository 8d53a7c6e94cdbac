WITH ends AS (SELECT loan_id, min(return_date) AS first_date FROM loan_returns
              WHERE return_date IS NOT NULL GROUP BY loan_id),
d AS (
  SELECT DISTINCT l.loan_id, cat.name AS category, (e.first_date - l.loan_date) AS days
  FROM loans l JOIN ends e ON l.loan_id = e.loan_id
  JOIN copies c ON l.copy_id = c.copy_id
  JOIN books b ON c.book_id = b.book_id
  JOIN categories cat ON b.category_id = cat.category_id)
SELECT category, count(*)::BIGINT AS returned_loans, avg(days)::DOUBLE AS mean_days
FROM d GROUP BY category
