WITH j AS (
  SELECT d.seq, d.request_date, d.member_id, d.copy_id, c.status, m.member_id AS known_member
  FROM desk_requests d
  LEFT JOIN copies c ON d.copy_id = c.copy_id
  LEFT JOIN members m ON d.member_id = m.member_id
  WHERE d.kind = 'reserve'),
r AS (
  SELECT seq, CASE
    WHEN copy_id IS NULL OR status IS NULL THEN 'copy_not_found'
    WHEN status <> 'on_loan' THEN 'copy_not_on_loan'
    WHEN request_date IS NULL OR member_id IS NULL THEN 'missing_value'
    WHEN known_member IS NULL THEN 'unknown_reference' END AS reason
  FROM j)
SELECT seq, reason IS NULL AS accepted, reason,
  (CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END)::BIGINT AS reservation_id
FROM r
