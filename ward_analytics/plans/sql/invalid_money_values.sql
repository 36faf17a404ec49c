SELECT tran_id, 'amt_due' AS column_name, amt_due AS value FROM payment WHERE amt_due IS NOT NULL AND NOT regexp_full_match(trim(amt_due), '-?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT tran_id, 'cashamt' AS column_name, cashamt AS value FROM payment WHERE cashamt IS NOT NULL AND NOT regexp_full_match(trim(cashamt), '-?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT tran_id, 'coverage' AS column_name, coverage AS value FROM payment WHERE coverage IS NOT NULL AND NOT regexp_full_match(trim(coverage), '-?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT tran_id, 'insamt' AS column_name, insamt AS value FROM payment WHERE insamt IS NOT NULL AND NOT regexp_full_match(trim(insamt), '-?[0-9]+(\.[0-9]+)?')
