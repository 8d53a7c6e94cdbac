SELECT * FROM fines WHERE fine_id = (SELECT max(fine_id) FROM fines)
