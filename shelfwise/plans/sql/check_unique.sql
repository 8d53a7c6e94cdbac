SELECT 'members.email' AS constraint_name, CAST(email AS VARCHAR) AS value, count(DISTINCT CAST(member_id AS VARCHAR))::BIGINT AS holders FROM members WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT CAST(member_id AS VARCHAR)) >= 2
UNION ALL
SELECT 'loan_returns.loan_id' AS constraint_name, CAST(loan_id AS VARCHAR) AS value, count(DISTINCT CAST(return_id AS VARCHAR))::BIGINT AS holders FROM loan_returns WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(DISTINCT CAST(return_id AS VARCHAR)) >= 2
UNION ALL
SELECT 'fines.return_id' AS constraint_name, CAST(return_id AS VARCHAR) AS value, count(DISTINCT CAST(fine_id AS VARCHAR))::BIGINT AS holders FROM fines WHERE return_id IS NOT NULL GROUP BY return_id HAVING count(DISTINCT CAST(fine_id AS VARCHAR)) >= 2
