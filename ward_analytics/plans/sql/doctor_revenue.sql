WITH bills AS (
  SELECT tran_id, p1_id, paydate, CAST(CAST(trim(amt_due) AS DECIMAL(38,2)) * 100 AS HUGEINT) AS cents
  FROM (SELECT DISTINCT * FROM payment) WHERE regexp_full_match(trim(amt_due), '-?[0-9]+(\.[0-9]+)?')),
doctors AS (
  SELECT p1_id AS patient, doc_id FROM class1_patient WHERE doc_id IS NOT NULL
  UNION SELECT p2_id, doc_id FROM attends WHERE doc_id IS NOT NULL),
placed AS (
  SELECT patient, doc_id, row_number() OVER (PARTITION BY patient ORDER BY doc_id) AS place,
         count(*) OVER (PARTITION BY patient) AS n FROM doctors)
SELECT doc_id, CAST(year(paydate) AS INTEGER) AS year, CAST(month(paydate) AS INTEGER) AS month, count(*) AS n_bills,
       CAST(sum(sign(cents) * (abs(cents) // coalesce(n, 1) + CASE WHEN place <= abs(cents) % n THEN 1 ELSE 0 END)) AS DECIMAL(38,2)) / 100 AS revenue
FROM bills LEFT JOIN placed ON patient = p1_id
GROUP BY ALL
