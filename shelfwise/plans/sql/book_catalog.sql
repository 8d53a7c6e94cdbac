SELECT b.book_id, upper(b.title) AS title, c.name AS category, p.name AS publisher
FROM books b
JOIN categories c ON b.category_id = c.category_id
JOIN publishers p ON b.publisher_id = p.publisher_id
