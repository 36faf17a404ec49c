SELECT fname, lname, phone, pid FROM (
  SELECT p.fname, p.lname, unnest(p.phones) AS phone, t.pid
  FROM person p JOIN (SELECT p1_id AS pid FROM record_info WHERE p1_id NOT IN (SELECT p2_id FROM class2_patient) GROUP BY p1_id HAVING count(record_no) > 3) t ON t.pid = p.id) x
