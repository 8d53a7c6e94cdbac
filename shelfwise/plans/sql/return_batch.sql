WITH req AS (SELECT seq, request_date, loan_id FROM desk_requests WHERE kind = 'return'),
l AS (SELECT DISTINCT loan_id, due_date FROM loans),
j AS (
  SELECT q.*, l.due_date, l.loan_id IS NOT NULL AS known,
    EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = q.loan_id) AS returned
  FROM req q LEFT JOIN l ON q.loan_id = l.loan_id),
v AS (SELECT *, (loan_id IS NOT NULL AND request_date IS NOT NULL AND NOT returned AND known) AS valid FROM j),
k AS (SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY loan_id, valid ORDER BY seq) END AS rk FROM v),
o AS (
  SELECT *, CASE
    WHEN loan_id IS NULL OR request_date IS NULL THEN 'missing_value'
    WHEN returned THEN 'already_returned'
    WHEN NOT known THEN 'unknown_reference'
    WHEN rk > 1 THEN 'already_returned' END AS reason
  FROM k),
a AS (
  SELECT seq, request_date, due_date,
    (SELECT coalesce(max(return_id), 0) FROM loan_returns) + row_number() OVER (ORDER BY seq) AS return_id
  FROM o WHERE reason IS NULL),
f AS (
  SELECT seq, (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (ORDER BY seq) AS fine_id,
    ((request_date - due_date) * 1.00)::DECIMAL(10,2) AS fine_amount
  FROM a WHERE request_date > due_date)
SELECT o.seq, o.reason IS NULL AS accepted, o.reason, a.return_id::BIGINT AS return_id,
  f.fine_id::BIGINT AS fine_id, f.fine_amount
FROM o LEFT JOIN a ON o.seq = a.seq LEFT JOIN f ON o.seq = f.seq
