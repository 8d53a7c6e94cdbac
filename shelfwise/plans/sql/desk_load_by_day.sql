SELECT request_date, kind, count(*)::BIGINT AS requests FROM desk_requests GROUP BY 1, 2
