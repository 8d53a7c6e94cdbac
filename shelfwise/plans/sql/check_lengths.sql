SELECT DISTINCT 'authors' AS table_name, 'name' AS column_name, CAST(author_id AS VARCHAR) AS row_key, length(rtrim(name, ' '))::INT AS length FROM authors WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'name' AS column_name, CAST(category_id AS VARCHAR) AS row_key, length(rtrim(name, ' '))::INT AS length FROM categories WHERE length(rtrim(name, ' ')) > 50
UNION ALL
SELECT DISTINCT 'publishers' AS table_name, 'name' AS column_name, CAST(publisher_id AS VARCHAR) AS row_key, length(rtrim(name, ' '))::INT AS length FROM publishers WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'name' AS column_name, CAST(member_id AS VARCHAR) AS row_key, length(rtrim(name, ' '))::INT AS length FROM members WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'phone' AS column_name, CAST(member_id AS VARCHAR) AS row_key, length(rtrim(phone, ' '))::INT AS length FROM members WHERE length(rtrim(phone, ' ')) > 15
UNION ALL
SELECT DISTINCT 'members' AS table_name, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key, length(rtrim(email, ' '))::INT AS length FROM members WHERE length(rtrim(email, ' ')) > 100
UNION ALL
SELECT DISTINCT 'employees' AS table_name, 'name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, length(rtrim(name, ' '))::INT AS length FROM employees WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT DISTINCT 'employees' AS table_name, 'role' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, length(rtrim(role, ' '))::INT AS length FROM employees WHERE length(rtrim(role, ' ')) > 50
UNION ALL
SELECT DISTINCT 'books' AS table_name, 'title' AS column_name, CAST(book_id AS VARCHAR) AS row_key, length(rtrim(title, ' '))::INT AS length FROM books WHERE length(rtrim(title, ' ')) > 150
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'status' AS column_name, CAST(copy_id AS VARCHAR) AS row_key, length(rtrim(status, ' '))::INT AS length FROM copies WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT DISTINCT 'copies' AS table_name, 'location' AS column_name, CAST(copy_id AS VARCHAR) AS row_key, length(rtrim(location, ' '))::INT AS length FROM copies WHERE length(rtrim(location, ' ')) > 50
