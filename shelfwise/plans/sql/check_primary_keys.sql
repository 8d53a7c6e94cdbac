SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM categories GROUP BY 2 HAVING count(*) > 1 OR CAST(category_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'publishers' AS table_name, CAST(publisher_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM publishers GROUP BY 2 HAVING count(*) > 1 OR CAST(publisher_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM employees GROUP BY 2 HAVING count(*) > 1 OR CAST(employee_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'authors' AS table_name, CAST(author_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM authors GROUP BY 2 HAVING count(*) > 1 OR CAST(author_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'members' AS table_name, CAST(member_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM members GROUP BY 2 HAVING count(*) > 1 OR CAST(member_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'books' AS table_name, CAST(book_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM books GROUP BY 2 HAVING count(*) > 1 OR CAST(book_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'book_authors' AS table_name, CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM book_authors GROUP BY 2 HAVING count(*) > 1 OR CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'copies' AS table_name, CAST(copy_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM copies GROUP BY 2 HAVING count(*) > 1 OR CAST(copy_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'loans' AS table_name, CAST(loan_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM loans GROUP BY 2 HAVING count(*) > 1 OR CAST(loan_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'loan_returns' AS table_name, CAST(return_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM loan_returns GROUP BY 2 HAVING count(*) > 1 OR CAST(return_id AS VARCHAR) IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, count(*)::BIGINT AS occurrences FROM fines GROUP BY 2 HAVING count(*) > 1 OR CAST(fine_id AS VARCHAR) IS NULL
