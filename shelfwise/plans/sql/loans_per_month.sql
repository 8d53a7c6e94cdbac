SELECT date_trunc('month', loan_date)::DATE AS month,
  count(DISTINCT loan_id)::BIGINT AS loans, count(DISTINCT member_id)::BIGINT AS members,
  count(DISTINCT copy_id)::BIGINT AS copies
FROM loans GROUP BY 1
