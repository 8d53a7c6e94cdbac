SELECT l.member_id, min(l.loan_date) AS first_loan, max(l.loan_date) AS last_loan,
  count(DISTINCT l.loan_id)::BIGINT AS loans, count(DISTINCT c.book_id)::BIGINT AS distinct_books
FROM loans l LEFT JOIN copies c ON l.copy_id = c.copy_id
GROUP BY l.member_id
