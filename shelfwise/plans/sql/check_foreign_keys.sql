SELECT DISTINCT 'books.category_id' AS constraint_name, CAST(x.book_id AS VARCHAR) AS row_key, x.category_id::BIGINT AS missing_id FROM books x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
UNION ALL
SELECT DISTINCT 'books.publisher_id' AS constraint_name, CAST(x.book_id AS VARCHAR) AS row_key, x.publisher_id::BIGINT AS missing_id FROM books x WHERE x.publisher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM publishers y WHERE y.publisher_id = x.publisher_id)
UNION ALL
SELECT DISTINCT 'book_authors.book_id' AS constraint_name, CAST(x.book_id AS VARCHAR) || ',' || CAST(x.author_id AS VARCHAR) AS row_key, x.book_id::BIGINT AS missing_id FROM book_authors x WHERE x.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books y WHERE y.book_id = x.book_id)
UNION ALL
SELECT DISTINCT 'book_authors.author_id' AS constraint_name, CAST(x.book_id AS VARCHAR) || ',' || CAST(x.author_id AS VARCHAR) AS row_key, x.author_id::BIGINT AS missing_id FROM book_authors x WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors y WHERE y.author_id = x.author_id)
UNION ALL
SELECT DISTINCT 'copies.book_id' AS constraint_name, CAST(x.copy_id AS VARCHAR) AS row_key, x.book_id::BIGINT AS missing_id FROM copies x WHERE x.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books y WHERE y.book_id = x.book_id)
UNION ALL
SELECT DISTINCT 'loans.member_id' AS constraint_name, CAST(x.loan_id AS VARCHAR) AS row_key, x.member_id::BIGINT AS missing_id FROM loans x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION ALL
SELECT DISTINCT 'loans.copy_id' AS constraint_name, CAST(x.loan_id AS VARCHAR) AS row_key, x.copy_id::BIGINT AS missing_id FROM loans x WHERE x.copy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM copies y WHERE y.copy_id = x.copy_id)
UNION ALL
SELECT DISTINCT 'loans.employee_id' AS constraint_name, CAST(x.loan_id AS VARCHAR) AS row_key, x.employee_id::BIGINT AS missing_id FROM loans x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees y WHERE y.employee_id = x.employee_id)
UNION ALL
SELECT DISTINCT 'loan_returns.loan_id' AS constraint_name, CAST(x.return_id AS VARCHAR) AS row_key, x.loan_id::BIGINT AS missing_id FROM loan_returns x WHERE x.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loans y WHERE y.loan_id = x.loan_id)
UNION ALL
SELECT DISTINCT 'fines.return_id' AS constraint_name, CAST(x.fine_id AS VARCHAR) AS row_key, x.return_id::BIGINT AS missing_id FROM fines x WHERE x.return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_returns y WHERE y.return_id = x.return_id)
