SELECT fname, lname, phone, id FROM (
  SELECT p.fname, p.lname, unnest(p.phones) AS phone, p.id
  FROM person p JOIN (SELECT p1_id FROM record_info GROUP BY p1_id HAVING count(record_no) > 3) t ON t.p1_id = p.id) x
