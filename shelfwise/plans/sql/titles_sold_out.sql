WITH once AS (SELECT DISTINCT loan_id, copy_id, loan_date FROM loans),
back AS (SELECT loan_id, min(return_date) AS day, true AS returned FROM loan_returns GROUP BY loan_id),
ordered AS (SELECT loan_id, copy_id, loan_date, lead(loan_date) OVER (PARTITION BY copy_id ORDER BY loan_date, loan_id) AS lent_again FROM once),
spans AS (SELECT copy_id, greatest(loan_date, DATE '2025-11-01') AS first_day,
                 least(CASE WHEN returned THEN day - 1 ELSE coalesce(lent_again - 1, DATE '2026-10-31') END, DATE '2026-10-31') AS last_day,
                 returned AND day IS NULL AS undated
          FROM ordered LEFT JOIN back USING (loan_id)),
days AS (SELECT DISTINCT copy_id, unnest(range(first_day - DATE '2025-11-01', last_day - DATE '2025-11-01' + 1)) AS day
         FROM spans WHERE undated IS NOT TRUE),
lent AS (SELECT book_id, day, count(*) AS lent FROM days JOIN copies USING (copy_id) GROUP BY book_id, day),
stock AS (SELECT book_id, count(*) AS copies FROM copies GROUP BY book_id),
figures AS (SELECT book_id, max(lent) AS peak_out, count(*) FILTER (lent = copies) AS sold_out_days
            FROM lent JOIN stock USING (book_id) GROUP BY book_id)
SELECT book_id, title, copies, coalesce(peak_out, 0)::BIGINT AS peak_out, coalesce(sold_out_days, 0)::INT AS sold_out_days
FROM books JOIN stock USING (book_id) LEFT JOIN figures USING (book_id)
