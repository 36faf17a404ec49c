WITH b AS (SELECT DISTINCT * FROM payment WHERE p1_id IS NOT NULL)
SELECT p1_id, count(*) AS n_bills, CAST(sum(CASE WHEN regexp_full_match(trim(amt_due), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amt_due) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS total_due,
  CAST(sum(CASE WHEN regexp_full_match(trim(cashamt), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(cashamt) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS cash_total, CAST(sum(CASE WHEN regexp_full_match(trim(insamt), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(insamt) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS insured_total
FROM b GROUP BY p1_id
