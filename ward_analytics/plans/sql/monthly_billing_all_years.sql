SELECT CAST(year(paydate) AS INTEGER) AS year, CAST(month(paydate) AS INTEGER) AS month,
  count(*) AS n_bills, CAST(sum(CASE WHEN regexp_full_match(trim(amt_due), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amt_due) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS total_amount
FROM payment WHERE paydate IS NOT NULL GROUP BY 1, 2
