SELECT b.book_id, b.title,
  (SELECT count(*) FROM copies c WHERE c.book_id = b.book_id)::BIGINT AS copies,
  (SELECT count(*) FROM copies c WHERE c.book_id = b.book_id AND c.status = 'available')::BIGINT AS stored_available,
  (SELECT count(DISTINCT l.loan_id) FROM loans l JOIN copies c ON l.copy_id = c.copy_id
    WHERE c.book_id = b.book_id
      AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id))::BIGINT AS open_loans
FROM books b
