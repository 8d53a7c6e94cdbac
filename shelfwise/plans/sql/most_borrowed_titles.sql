SELECT b.title, count(DISTINCT l.loan_id)::BIGINT AS times_borrowed
FROM loans l
JOIN copies c ON l.copy_id = c.copy_id
JOIN books b ON c.book_id = b.book_id
WHERE l.loan_date >= (DATE '2026-11-01' - INTERVAL 3 MONTH)::DATE
GROUP BY b.title
ORDER BY times_borrowed DESC, b.title ASC
