SELECT a.author_id, a.name, count(DISTINCT l.loan_id)::BIGINT AS loans
FROM loans l
JOIN copies c ON l.copy_id = c.copy_id
JOIN (SELECT DISTINCT book_id, author_id FROM book_authors) ba ON c.book_id = ba.book_id
JOIN authors a ON ba.author_id = a.author_id
GROUP BY a.author_id, a.name
