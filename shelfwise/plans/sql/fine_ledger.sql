SELECT f.fine_id, f.amount, f.paid, m.name AS member
FROM fines f
JOIN (SELECT DISTINCT return_id, loan_id FROM loan_returns) r ON f.return_id = r.return_id
JOIN (SELECT DISTINCT loan_id, member_id FROM loans) l ON r.loan_id = l.loan_id
JOIN members m ON l.member_id = m.member_id
