SELECT d.id FROM employee d
WHERE d.role = 'doctor' AND NOT EXISTS (
  SELECT 1 FROM attends a JOIN (SELECT p1_id FROM payment WHERE p1_id IS NOT NULL AND paydate IS NOT NULL AND CAST(trunc(((year(TIMESTAMP '2025-01-01 00:00:00') - year(paydate)) * 12 + month(TIMESTAMP '2025-01-01 00:00:00') - month(paydate) + CASE WHEN day(TIMESTAMP '2025-01-01 00:00:00') = day(paydate) OR (day(TIMESTAMP '2025-01-01 00:00:00') = day(last_day(TIMESTAMP '2025-01-01 00:00:00')) AND day(paydate) = day(last_day(paydate))) THEN 0.0 ELSE ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(date_trunc('month', TIMESTAMP '2025-01-01 00:00:00'))) - (epoch_us(paydate) - epoch_us(date_trunc('month', paydate)))) / 2678400000000.0 END)) AS BIGINT) <= 5) r ON r.p1_id = a.p2_id WHERE a.doc_id = d.id
  UNION ALL
  SELECT 1 FROM class1_patient c JOIN (SELECT p1_id FROM payment WHERE p1_id IS NOT NULL AND paydate IS NOT NULL AND CAST(trunc(((year(TIMESTAMP '2025-01-01 00:00:00') - year(paydate)) * 12 + month(TIMESTAMP '2025-01-01 00:00:00') - month(paydate) + CASE WHEN day(TIMESTAMP '2025-01-01 00:00:00') = day(paydate) OR (day(TIMESTAMP '2025-01-01 00:00:00') = day(last_day(TIMESTAMP '2025-01-01 00:00:00')) AND day(paydate) = day(last_day(paydate))) THEN 0.0 ELSE ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(date_trunc('month', TIMESTAMP '2025-01-01 00:00:00'))) - (epoch_us(paydate) - epoch_us(date_trunc('month', paydate)))) / 2678400000000.0 END)) AS BIGINT) <= 5) r ON r.p1_id = c.p1_id WHERE c.doc_id = d.id)
