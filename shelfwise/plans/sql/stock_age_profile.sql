SELECT g.name AS category,
       CASE WHEN acquired_on <= DATE '2026-11-01' THEN date_part('year', age(DATE '2026-11-01', acquired_on))::int END AS age_years,
       count(*) AS copies,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM loans l WHERE l.copy_id = c.copy_id
                                    AND l.loan_date BETWEEN DATE '2025-11-01' AND DATE '2026-10-31')) AS idle
FROM copies c LEFT JOIN copy_acquisitions a USING (copy_id) LEFT JOIN books b USING (book_id)
LEFT JOIN categories g USING (category_id) GROUP BY ALL
