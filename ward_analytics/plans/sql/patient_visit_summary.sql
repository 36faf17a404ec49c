SELECT p1_id, count(DISTINCT record_no) AS n_visits, min(rdate) AS first_visit, max(rdate) AS last_visit,
  coalesce(p1_id IN (SELECT p2_id FROM class2_patient WHERE p2_id IS NOT NULL), false) AS admitted
FROM record_info WHERE p1_id IS NOT NULL GROUP BY p1_id
