SELECT 'person' AS table_name, count(*) AS n_rows FROM person
UNION ALL
SELECT 'employee' AS table_name, count(*) AS n_rows FROM employee
UNION ALL
SELECT 'class1_patient' AS table_name, count(*) AS n_rows FROM class1_patient
UNION ALL
SELECT 'class2_patient' AS table_name, count(*) AS n_rows FROM class2_patient
UNION ALL
SELECT 'attends' AS table_name, count(*) AS n_rows FROM attends
UNION ALL
SELECT 'record_info' AS table_name, count(*) AS n_rows FROM record_info
UNION ALL
SELECT 'treatment' AS table_name, count(*) AS n_rows FROM treatment
UNION ALL
SELECT 'treating' AS table_name, count(*) AS n_rows FROM treating
UNION ALL
SELECT 'pharmacy' AS table_name, count(*) AS n_rows FROM pharmacy
UNION ALL
SELECT 'insurance' AS table_name, count(*) AS n_rows FROM insurance
UNION ALL
SELECT 'payment' AS table_name, count(*) AS n_rows FROM payment
UNION ALL
SELECT 'recording' AS table_name, count(*) AS n_rows FROM recording
