SELECT r.seq, r.member_id, coalesce(l.loan_count, 0) AS loan_count, coalesce(f.owes, false) AS has_unpaid_fines
FROM desk_requests r
LEFT JOIN (SELECT member_id, count(DISTINCT loan_id) AS loan_count FROM loans
           WHERE member_id IN (SELECT member_id FROM members) GROUP BY member_id) l USING (member_id)
LEFT JOIN (SELECT DISTINCT member_id, true AS owes
           FROM fines JOIN loan_returns USING (return_id) JOIN loans USING (loan_id) JOIN members USING (member_id)
           WHERE NOT paid) f USING (member_id)
WHERE r.kind IN ('checkout', 'reserve')
