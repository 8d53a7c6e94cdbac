SELECT copy_id, copy_number, book_id FROM copies WHERE status = 'available' ORDER BY copy_id LIMIT 1
