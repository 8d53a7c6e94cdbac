WITH l AS (
  SELECT DISTINCT loan_id, year(loan_date)::INTEGER AS year, member_id, copy_id, book_id,
         trim(split_part(location, '/', 1)) AS branch, c.copy_id IS NOT NULL AS known
  FROM loans LEFT JOIN copies c USING (copy_id))
SELECT year, branch, count(*) AS loans, count(DISTINCT member_id) AS borrowers, count(DISTINCT book_id) AS books
FROM l WHERE known GROUP BY year, branch
UNION ALL
SELECT year, NULL, count(*), count(DISTINCT member_id), count(DISTINCT book_id) FROM l GROUP BY year
