SELECT pid FROM (SELECT p1_id AS pid FROM record_info WHERE p1_id NOT IN (SELECT p2_id FROM class2_patient) GROUP BY p1_id HAVING count(record_no) > 3) t
