WITH d AS (SELECT id FROM employee WHERE role = 'doctor'),
n1 AS (SELECT doc_id, count(p1_id) AS n FROM class1_patient GROUP BY doc_id),
n2 AS (SELECT doc_id, count(p2_id) AS n FROM attends GROUP BY doc_id),
links AS (SELECT doc_id, p1_id AS pat FROM class1_patient UNION SELECT doc_id, p2_id FROM attends),
lb AS (SELECT l.doc_id, max(p.paydate) AS last_bill FROM links l JOIN payment p ON p.p1_id = l.pat GROUP BY l.doc_id),
idle AS (SELECT d.id FROM employee d
WHERE d.role = 'doctor' AND NOT EXISTS (
  SELECT 1 FROM attends a JOIN (SELECT p1_id FROM payment WHERE p1_id IS NOT NULL AND paydate IS NOT NULL AND CAST(trunc(((year(TIMESTAMP '2025-01-01 00:00:00') - year(paydate)) * 12 + month(TIMESTAMP '2025-01-01 00:00:00') - month(paydate) + CASE WHEN day(TIMESTAMP '2025-01-01 00:00:00') = day(paydate) OR (day(TIMESTAMP '2025-01-01 00:00:00') = day(last_day(TIMESTAMP '2025-01-01 00:00:00')) AND day(paydate) = day(last_day(paydate))) THEN 0.0 ELSE ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(date_trunc('month', TIMESTAMP '2025-01-01 00:00:00'))) - (epoch_us(paydate) - epoch_us(date_trunc('month', paydate)))) / 2678400000000.0 END)) AS BIGINT) <= 5) r ON r.p1_id = a.p2_id WHERE a.doc_id = d.id
  UNION ALL
  SELECT 1 FROM class1_patient c JOIN (SELECT p1_id FROM payment WHERE p1_id IS NOT NULL AND paydate IS NOT NULL AND CAST(trunc(((year(TIMESTAMP '2025-01-01 00:00:00') - year(paydate)) * 12 + month(TIMESTAMP '2025-01-01 00:00:00') - month(paydate) + CASE WHEN day(TIMESTAMP '2025-01-01 00:00:00') = day(paydate) OR (day(TIMESTAMP '2025-01-01 00:00:00') = day(last_day(TIMESTAMP '2025-01-01 00:00:00')) AND day(paydate) = day(last_day(paydate))) THEN 0.0 ELSE ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(date_trunc('month', TIMESTAMP '2025-01-01 00:00:00'))) - (epoch_us(paydate) - epoch_us(date_trunc('month', paydate)))) / 2678400000000.0 END)) AS BIGINT) <= 5) r ON r.p1_id = c.p1_id WHERE c.doc_id = d.id))
SELECT d.id, coalesce(n1.n, 0) AS n_outpatients, coalesce(n2.n, 0) AS n_attended,
  (coalesce(n1.n, 0) > 5 AND coalesce(n2.n, 0) > 10) AS is_top, lb.last_bill,
  coalesce(d.id IN (SELECT id FROM idle), false) AS is_idle
FROM d LEFT JOIN n1 ON n1.doc_id = d.id LEFT JOIN n2 ON n2.doc_id = d.id LEFT JOIN lb ON lb.doc_id = d.id
