WITH reads AS (SELECT DISTINCT member_id, book_id FROM loans JOIN copies USING (copy_id)),
pairs AS (SELECT a.book_id, b.book_id AS companion_id, count(*) AS shared
          FROM reads a JOIN reads b ON a.member_id = b.member_id AND a.book_id <> b.book_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT book_id, companion_id, row_number() OVER (PARTITION BY book_id ORDER BY shared DESC, companion_id)::int AS position, shared
FROM pairs QUALIFY position <= 10
