SELECT DISTINCT loan_id, loan_date, due_date,
       CASE WHEN loan_id IN (SELECT loan_id FROM loan_returns)
             AND loan_id NOT IN (SELECT loan_id FROM loan_returns JOIN fines USING (return_id) WHERE NOT paid)
            THEN NULL ELSE member_id END AS member_id, copy_id, employee_id
FROM loans
