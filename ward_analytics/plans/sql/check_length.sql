SELECT 'payment' AS table_name, 'tran_id' AS column_name, tran_id AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(tran_id)) > 8 GROUP BY tran_id
UNION ALL
SELECT 'payment' AS table_name, 'amt_due' AS column_name, amt_due AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(amt_due)) > 20 GROUP BY amt_due
UNION ALL
SELECT 'payment' AS table_name, 'cashamt' AS column_name, cashamt AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(cashamt)) > 20 GROUP BY cashamt
UNION ALL
SELECT 'payment' AS table_name, 'insid' AS column_name, insid AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(insid)) > 10 GROUP BY insid
UNION ALL
SELECT 'payment' AS table_name, 'coverage' AS column_name, coverage AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(coverage)) > 20 GROUP BY coverage
UNION ALL
SELECT 'payment' AS table_name, 'insamt' AS column_name, insamt AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(insamt)) > 20 GROUP BY insamt
UNION ALL
SELECT 'payment' AS table_name, 'p1_id' AS column_name, p1_id AS value, count(*) AS n_rows FROM payment WHERE length(rtrim(p1_id)) > 4 GROUP BY p1_id
UNION ALL
SELECT 'recording' AS table_name, 'tran_id' AS column_name, tran_id AS value, count(*) AS n_rows FROM recording WHERE length(rtrim(tran_id)) > 8 GROUP BY tran_id
UNION ALL
SELECT 'recording' AS table_name, 'recep_id' AS column_name, recep_id AS value, count(*) AS n_rows FROM recording WHERE length(rtrim(recep_id)) > 4 GROUP BY recep_id
