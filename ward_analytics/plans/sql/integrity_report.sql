SELECT 'payment' AS table_name, 'not_null' AS check_name, 'tran_id' AS column_names, count(*) FILTER (WHERE tran_id IS NULL) AS n_violations FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS check_name, 'c_flag' AS column_names, count(*) FILTER (WHERE c_flag IS NULL) AS n_violations FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS check_name, 'i_flag' AS column_names, count(*) FILTER (WHERE i_flag IS NULL) AS n_violations FROM payment
UNION ALL
SELECT 'recording' AS table_name, 'not_null' AS check_name, 'tran_id' AS column_names, count(*) FILTER (WHERE tran_id IS NULL) AS n_violations FROM recording
UNION ALL
SELECT 'recording' AS table_name, 'not_null' AS check_name, 'recep_id' AS column_names, count(*) FILTER (WHERE recep_id IS NULL) AS n_violations FROM recording
UNION ALL
SELECT 'payment', 'primary_key', 'tran_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM payment GROUP BY tran_id HAVING count(*) > 1 OR tran_id IS NULL) k
UNION ALL
SELECT 'recording', 'primary_key', 'tran_id,recep_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM recording GROUP BY tran_id, recep_id HAVING count(*) > 1 OR tran_id IS NULL OR recep_id IS NULL) k
UNION ALL
SELECT 'recording', 'foreign_key', 'tran_id', count(*) FROM recording r WHERE r.tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.tran_id = r.tran_id)
UNION ALL
SELECT 'recording', 'foreign_key', 'recep_id', count(*) FROM recording r WHERE r.recep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.role = 'receptionist' AND e.id = r.recep_id)
UNION ALL
SELECT 'payment', 'foreign_key', 'p1_id', count(*) FROM payment p WHERE p.p1_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM class1_patient c WHERE c.p1_id = p.p1_id)
UNION ALL
SELECT 'payment', 'length', 'tran_id', count(*) FILTER (WHERE length(rtrim(tran_id)) > 8) FROM payment
UNION ALL
SELECT 'payment', 'length', 'amt_due', count(*) FILTER (WHERE length(rtrim(amt_due)) > 20) FROM payment
UNION ALL
SELECT 'payment', 'length', 'cashamt', count(*) FILTER (WHERE length(rtrim(cashamt)) > 20) FROM payment
UNION ALL
SELECT 'payment', 'length', 'insid', count(*) FILTER (WHERE length(rtrim(insid)) > 10) FROM payment
UNION ALL
SELECT 'payment', 'length', 'coverage', count(*) FILTER (WHERE length(rtrim(coverage)) > 20) FROM payment
UNION ALL
SELECT 'payment', 'length', 'insamt', count(*) FILTER (WHERE length(rtrim(insamt)) > 20) FROM payment
UNION ALL
SELECT 'payment', 'length', 'p1_id', count(*) FILTER (WHERE length(rtrim(p1_id)) > 4) FROM payment
UNION ALL
SELECT 'recording', 'length', 'tran_id', count(*) FILTER (WHERE length(rtrim(tran_id)) > 8) FROM recording
UNION ALL
SELECT 'recording', 'length', 'recep_id', count(*) FILTER (WHERE length(rtrim(recep_id)) > 4) FROM recording
