WITH RECURSIVE written AS (
  SELECT DISTINCT book_id, author_id, lower(trim(title, ' ')) AS name FROM books JOIN book_authors USING (book_id) WHERE title IS NOT NULL AND author_id IS NOT NULL),
links AS (SELECT DISTINCT a.book_id AS a, b.book_id AS b FROM written a JOIN written b USING (name, author_id)),
reach AS (SELECT book_id AS a, book_id AS b FROM books UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS book_id, min(b) AS work_id, count(*) AS editions FROM reach GROUP BY a
