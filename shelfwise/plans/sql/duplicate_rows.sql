SELECT 'categories' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM categories GROUP BY category_id, name)
UNION ALL
SELECT 'publishers' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM publishers GROUP BY publisher_id, name)
UNION ALL
SELECT 'employees' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM employees GROUP BY employee_id, name, role)
UNION ALL
SELECT 'authors' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM authors GROUP BY author_id, name)
UNION ALL
SELECT 'members' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM members GROUP BY member_id, name, phone, email)
UNION ALL
SELECT 'books' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM books GROUP BY book_id, title, publication_year, category_id, publisher_id)
UNION ALL
SELECT 'book_authors' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM book_authors GROUP BY book_id, author_id)
UNION ALL
SELECT 'copies' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM copies GROUP BY copy_id, copy_number, status, location, book_id)
UNION ALL
SELECT 'loans' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM loans GROUP BY loan_id, loan_date, due_date, member_id, copy_id, employee_id)
UNION ALL
SELECT 'loan_returns' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM loan_returns GROUP BY return_id, return_date, loan_id)
UNION ALL
SELECT 'fines' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM fines GROUP BY fine_id, amount, paid, return_id)
UNION ALL
SELECT 'desk_requests' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_affected FROM (SELECT count(*) AS n FROM desk_requests GROUP BY seq, kind, request_date, member_id, copy_id, employee_id, due_date, loan_id, fine_id)
