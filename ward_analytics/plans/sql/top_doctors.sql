SELECT p.fname, p.lname, e.startdate
FROM (SELECT doc_id FROM class1_patient GROUP BY doc_id HAVING count(p1_id) > 5
     INTERSECT
     SELECT doc_id FROM attends GROUP BY doc_id HAVING count(p2_id) > 10) t JOIN person p ON p.id = t.doc_id JOIN employee e ON e.id = t.doc_id
