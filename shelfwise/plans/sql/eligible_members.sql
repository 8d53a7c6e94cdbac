SELECT m.member_id FROM members m
WHERE (SELECT count(DISTINCT l.loan_id) FROM loans l
       WHERE l.member_id = m.member_id
         AND NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = l.loan_id)) < 3
  AND NOT EXISTS (SELECT 1 FROM fines f
       JOIN loan_returns r ON f.return_id = r.return_id
       JOIN loans l ON r.loan_id = l.loan_id
       WHERE l.member_id = m.member_id AND f.paid = false)
ORDER BY m.member_id
