SELECT e.id, e.role,
  coalesce(e.id IN (SELECT p1_id FROM class1_patient WHERE p1_id IS NOT NULL), false) AS outpatient,
  (SELECT count(*) FROM class2_patient c WHERE c.p2_id = e.id) AS n_admissions
FROM employee e
WHERE e.id IN (SELECT p1_id FROM class1_patient WHERE p1_id IS NOT NULL)
   OR e.id IN (SELECT p2_id FROM class2_patient WHERE p2_id IS NOT NULL)
