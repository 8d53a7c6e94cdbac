SELECT a.name AS author, count(*)::BIGINT AS title_count
FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba
JOIN authors a ON ba.author_id = a.author_id
GROUP BY a.name
ORDER BY title_count DESC, author ASC
