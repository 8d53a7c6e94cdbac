SELECT DISTINCT * FROM loans WHERE loan_id = (SELECT max(loan_id) FROM loans)
