SELECT b.book_id, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM copies c WHERE c.book_id = b.book_id)
