SELECT * FROM ({{latest_students}}) WHERE status = 'CUR'
