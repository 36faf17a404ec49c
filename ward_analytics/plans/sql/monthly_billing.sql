SELECT CAST(month(paydate) AS INTEGER) AS month,
  CAST(sum(CASE WHEN regexp_full_match(trim(amt_due), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amt_due) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS total_amount
FROM payment WHERE paydate >= TIMESTAMP '2017-01-01 00:00:00' AND paydate < TIMESTAMP '2018-01-01 00:00:00'
GROUP BY month(paydate)
