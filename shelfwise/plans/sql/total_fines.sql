SELECT coalesce(sum(amount), 0)::DECIMAL(20,2) AS total FROM (SELECT DISTINCT * FROM fines)
