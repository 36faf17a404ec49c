SELECT CASE WHEN expir_date < TIMESTAMP '2025-01-01 00:00:00' THEN 'expired' ELSE 'upcoming' END AS status,
  CASE WHEN expir_date >= TIMESTAMP '2025-01-01 00:00:00' THEN CAST(year(expir_date) AS INTEGER) END AS year,
  CASE WHEN expir_date >= TIMESTAMP '2025-01-01 00:00:00' THEN CAST(month(expir_date) AS INTEGER) END AS month,
  count(*) AS n_medicines, CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS BIGINT) AS units
FROM pharmacy WHERE expir_date IS NOT NULL GROUP BY 1, 2, 3
