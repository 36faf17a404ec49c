WITH d AS (SELECT id, specialization FROM employee WHERE role = 'doctor'),
a AS (SELECT doc_id, count(DISTINCT p2_id) AS n FROM attends WHERE p2_id IS NOT NULL GROUP BY doc_id),
x AS (SELECT d.id, d.specialization, coalesce(a.n, 0) AS n_attended FROM d LEFT JOIN a ON a.doc_id = d.id)
SELECT id, specialization, n_attended,
  CAST(rank() OVER (PARTITION BY specialization ORDER BY n_attended DESC) AS INTEGER) AS rank,
  CASE WHEN sum(n_attended) OVER (PARTITION BY specialization) <> 0
       THEN CAST(n_attended AS DOUBLE) / sum(n_attended) OVER (PARTITION BY specialization) END AS share
FROM x
