WITH holds AS (
  SELECT q.seq, q.copy_id, q.member_id, m.name AS member, q.request_date
  FROM desk_requests q JOIN copies c USING (copy_id) JOIN members m USING (member_id)
  WHERE q.kind = 'reserve' AND c.status = 'on_loan' AND q.request_date IS NOT NULL)
SELECT copy_id, row_number() OVER (PARTITION BY copy_id ORDER BY seq)::int AS position,
       row_number() OVER (ORDER BY seq) AS reservation_id, member_id, member,
       request_date AS reservation_date, (DATE '2026-11-30' - request_date)::int AS wait_days
FROM holds
