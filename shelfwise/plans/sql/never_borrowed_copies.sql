SELECT c.copy_id, b.title
FROM copies c JOIN books b ON c.book_id = b.book_id
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.copy_id = c.copy_id)
