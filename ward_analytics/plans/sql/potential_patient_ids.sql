SELECT p1_id FROM (SELECT p1_id FROM record_info GROUP BY p1_id HAVING count(record_no) > 3) t
