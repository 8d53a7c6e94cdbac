SELECT d.seq, d.copy_id, c.status, c.book_id, b.title
FROM desk_requests d LEFT JOIN copies c ON d.copy_id = c.copy_id
LEFT JOIN books b ON c.book_id = b.book_id
WHERE d.copy_id IS NOT NULL
