WITH b AS (SELECT DISTINCT * FROM payment WHERE paydate IS NOT NULL),
j AS (SELECT CAST(year(b.paydate) AS INTEGER) AS year, i.provider, CASE WHEN regexp_full_match(trim(b.amt_due), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b.amt_due) AS DECIMAL(38,2)) END AS amt
      FROM b LEFT JOIN insurance i ON i.insid = b.insid)
SELECT 'provider' AS level, year, provider, count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(38,2)) AS total_due FROM j GROUP BY year, provider
UNION ALL
SELECT 'year', year, NULL, count(*), CAST(sum(amt) AS DECIMAL(38,2)) FROM j GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(amt) AS DECIMAL(38,2)) FROM j
