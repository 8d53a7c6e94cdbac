SELECT b.book_id, count(DISTINCT l.member_id)::BIGINT AS borrowers
FROM loans l JOIN copies c ON l.copy_id = c.copy_id JOIN books b ON c.book_id = b.book_id
GROUP BY b.book_id
