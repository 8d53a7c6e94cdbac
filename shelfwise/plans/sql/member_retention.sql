WITH m AS (SELECT DISTINCT member_id, date_trunc('month', loan_date)::DATE AS month FROM loans),
f AS (SELECT member_id, min(month) AS first_month FROM m GROUP BY member_id),
cohorts AS (SELECT first_month, count(*) AS members FROM f GROUP BY first_month),
grid AS (SELECT first_month, members, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM m)) + 1)) AS later
         FROM cohorts),
back AS (SELECT first_month, date_diff('month', first_month, month) AS later, count(*) AS active
         FROM m JOIN f USING (member_id) GROUP BY 1, 2)
SELECT first_month, later::INTEGER AS months_later, members, coalesce(active, 0) AS active,
       coalesce(active, 0) / members AS active_share
FROM grid LEFT JOIN back USING (first_month, later)
