SELECT c.doc_id, CAST(year(r.rdate) AS INTEGER) AS year, CAST(month(r.rdate) AS INTEGER) AS month,
  count(*) AS n_visits, count(DISTINCT r.p1_id) AS n_patients
FROM record_info r JOIN class1_patient c ON c.p1_id = r.p1_id
WHERE r.rdate IS NOT NULL AND c.doc_id IS NOT NULL
GROUP BY 1, 2, 3
