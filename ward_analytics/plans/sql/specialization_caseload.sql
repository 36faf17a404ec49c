WITH d AS (SELECT id, specialization FROM employee WHERE role = 'doctor'),
n1 AS (SELECT doc_id, count(*) AS c FROM class1_patient GROUP BY doc_id),
n2 AS (SELECT doc_id, count(*) AS c FROM attends GROUP BY doc_id)
SELECT d.specialization, count(*) AS n_doctors, CAST(coalesce(sum(n1.c), 0) AS BIGINT) AS n_outpatients,
  CAST(coalesce(sum(n2.c), 0) AS BIGINT) AS n_attended
FROM d LEFT JOIN n1 ON n1.doc_id = d.id LEFT JOIN n2 ON n2.doc_id = d.id GROUP BY d.specialization
