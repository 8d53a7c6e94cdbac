SELECT DISTINCT 'categories' AS table_name, 'category_id' AS column_name, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE category_id IS NULL
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'name' AS column_name, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'publishers' AS table_name, 'publisher_id' AS column_name, CAST(publisher_id AS VARCHAR) AS row_key FROM publishers WHERE publisher_id IS NULL
UNION ALL
SELECT DISTINCT 'publishers' AS table_name, 'name' AS column_name, CAST(publisher_id AS VARCHAR) AS row_key FROM publishers WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, 'employee_id' AS column_name, CAST(employee_id AS VARCHAR) AS row_key FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, 'name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key FROM employees WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, 'role' AS column_name, CAST(employee_id AS VARCHAR) AS row_key FROM employees WHERE role IS NULL
UNION ALL
SELECT DISTINCT 'authors' AS table_name, 'author_id' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM authors WHERE author_id IS NULL
UNION ALL
SELECT DISTINCT 'authors' AS table_name, 'name' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM authors WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE member_id IS NULL
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'phone' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE phone IS NULL
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE email IS NULL
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'book_id' AS column_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE book_id IS NULL
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'title' AS column_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE title IS NULL
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'publication_year' AS column_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE publication_year IS NULL
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'category_id' AS column_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE category_id IS NULL
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'publisher_id' AS column_name, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE publisher_id IS NULL
UNION ALL
SELECT DISTINCT 'book_authors' AS table_name, 'book_id' AS column_name, CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) AS row_key FROM book_authors WHERE book_id IS NULL
UNION ALL
SELECT DISTINCT 'book_authors' AS table_name, 'author_id' AS column_name, CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) AS row_key FROM book_authors WHERE author_id IS NULL
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'copy_id' AS column_name, CAST(copy_id AS VARCHAR) AS row_key FROM copies WHERE copy_id IS NULL
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'copy_number' AS column_name, CAST(copy_id AS VARCHAR) AS row_key FROM copies WHERE copy_number IS NULL
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'status' AS column_name, CAST(copy_id AS VARCHAR) AS row_key FROM copies WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'location' AS column_name, CAST(copy_id AS VARCHAR) AS row_key FROM copies WHERE location IS NULL
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'book_id' AS column_name, CAST(copy_id AS VARCHAR) AS row_key FROM copies WHERE book_id IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'loan_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_id IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'loan_date' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_date IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'due_date' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE due_date IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'member_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE member_id IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'copy_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE copy_id IS NULL
UNION ALL
SELECT DISTINCT 'loans' AS table_name, 'employee_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE employee_id IS NULL
UNION ALL
SELECT DISTINCT 'loan_returns' AS table_name, 'return_id' AS column_name, CAST(return_id AS VARCHAR) AS row_key FROM loan_returns WHERE return_id IS NULL
UNION ALL
SELECT DISTINCT 'loan_returns' AS table_name, 'return_date' AS column_name, CAST(return_id AS VARCHAR) AS row_key FROM loan_returns WHERE return_date IS NULL
UNION ALL
SELECT DISTINCT 'loan_returns' AS table_name, 'loan_id' AS column_name, CAST(return_id AS VARCHAR) AS row_key FROM loan_returns WHERE loan_id IS NULL
UNION ALL
SELECT DISTINCT 'fines' AS table_name, 'fine_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fines WHERE fine_id IS NULL
UNION ALL
SELECT DISTINCT 'fines' AS table_name, 'amount' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fines WHERE amount IS NULL
UNION ALL
SELECT DISTINCT 'fines' AS table_name, 'return_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fines WHERE return_id IS NULL
