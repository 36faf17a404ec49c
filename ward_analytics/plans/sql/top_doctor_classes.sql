SELECT t.doc_id, e.dtype
FROM (SELECT doc_id FROM class1_patient GROUP BY doc_id HAVING count(p1_id) > 5
     INTERSECT
     SELECT doc_id FROM attends GROUP BY doc_id HAVING count(p2_id) > 10) t JOIN employee e ON e.id = t.doc_id WHERE e.role = 'doctor'
