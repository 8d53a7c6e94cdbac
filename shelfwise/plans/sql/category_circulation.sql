SELECT cat.name AS category, year(l.loan_date)::INT AS year, count(DISTINCT l.loan_id)::BIGINT AS loans
FROM loans l
JOIN copies c ON l.copy_id = c.copy_id
JOIN books b ON c.book_id = b.book_id
JOIN categories cat ON b.category_id = cat.category_id
GROUP BY 1, 2
