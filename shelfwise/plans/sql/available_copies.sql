SELECT copy_id, copy_number, status, location FROM copies WHERE status = 'available'
