SELECT f.fine_id, f.amount,
  CASE WHEN f.fine_id IN (SELECT fine_id FROM desk_requests WHERE kind = 'pay' AND fine_id IS NOT NULL)
       THEN true ELSE f.paid END AS paid,
  f.return_id
FROM (SELECT DISTINCT * FROM fines) f
