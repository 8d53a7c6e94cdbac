SELECT upper(b.title) AS title, a.name AS author
FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba
JOIN books b ON ba.book_id = b.book_id
JOIN authors a ON ba.author_id = a.author_id
