SELECT DISTINCT 'books.publication_year' AS rule_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE NOT (publication_year >= 1000)
UNION ALL
SELECT DISTINCT 'loans.due_date' AS rule_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE NOT (due_date >= loan_date)
UNION ALL
SELECT DISTINCT 'fines.amount' AS rule_name, CAST(fine_id AS VARCHAR) AS row_key FROM fines WHERE NOT (amount >= 0)
