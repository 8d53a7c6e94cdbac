SELECT r.return_id, upper(m.name) AS member, b.title, r.return_date
FROM (SELECT DISTINCT return_id, return_date, loan_id FROM loan_returns) r
JOIN (SELECT DISTINCT loan_id, member_id, copy_id FROM loans) l ON r.loan_id = l.loan_id
JOIN members m ON l.member_id = m.member_id
JOIN copies c ON l.copy_id = c.copy_id
JOIN books b ON c.book_id = b.book_id
