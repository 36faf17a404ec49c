WITH people AS (
  SELECT id, min(id) OVER (PARTITION BY dob, regexp_replace(regexp_replace(lower(nfc_normalize(fname)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                           regexp_replace(regexp_replace(lower(nfc_normalize(lname)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS survivor
  FROM person WHERE dob IS NOT NULL),
ids AS (
  SELECT 'employee' AS table_name, 'id' AS column_name, id AS id FROM employee
  UNION ALL SELECT 'class1_patient' AS table_name, 'p1_id' AS column_name, p1_id AS id FROM class1_patient
  UNION ALL SELECT 'class1_patient' AS table_name, 'doc_id' AS column_name, doc_id AS id FROM class1_patient
  UNION ALL SELECT 'class2_patient' AS table_name, 'p2_id' AS column_name, p2_id AS id FROM class2_patient
  UNION ALL SELECT 'class2_patient' AS table_name, 'p1_id' AS column_name, p1_id AS id FROM class2_patient
  UNION ALL SELECT 'class2_patient' AS table_name, 'emp_id' AS column_name, emp_id AS id FROM class2_patient
  UNION ALL SELECT 'admission' AS table_name, 'p2_id' AS column_name, p2_id AS id FROM admission
  UNION ALL SELECT 'attends' AS table_name, 'doc_id' AS column_name, doc_id AS id FROM attends
  UNION ALL SELECT 'attends' AS table_name, 'p2_id' AS column_name, p2_id AS id FROM attends
  UNION ALL SELECT 'record_info' AS table_name, 'p1_id' AS column_name, p1_id AS id FROM record_info
  UNION ALL SELECT 'treating' AS table_name, 'p2_id' AS column_name, p2_id AS id FROM treating
  UNION ALL SELECT 'payment' AS table_name, 'p1_id' AS column_name, p1_id AS id FROM payment
  UNION ALL SELECT 'recording' AS table_name, 'recep_id' AS column_name, recep_id AS id FROM recording)
SELECT table_name, column_name, count(*) FILTER (p.survivor <> ids.id) AS n_changed, count(DISTINCT coalesce(p.survivor, ids.id)) AS n_ids
FROM ids LEFT JOIN people p ON p.id = ids.id GROUP BY table_name, column_name
