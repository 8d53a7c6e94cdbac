WITH counts AS (
  SELECT l.member_id, m.name, count(DISTINCT l.loan_id)::BIGINT AS loans
  FROM loans l JOIN members m ON l.member_id = m.member_id
  WHERE l.loan_date >= DATE '2025-11-01' AND l.loan_date < DATE '2026-11-01'
  GROUP BY l.member_id, m.name),
ranked AS (SELECT *, (rank() OVER (ORDER BY loans DESC))::INT AS rank FROM counts)
SELECT member_id, name, loans, rank FROM ranked WHERE rank <= 100
