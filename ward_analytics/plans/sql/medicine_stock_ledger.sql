WITH used AS (
  SELECT t.mcode, CAST(year(p.admt_date) AS INTEGER) AS year, count(*) AS used
  FROM treating t JOIN (SELECT DISTINCT * FROM class2_patient) p ON p.p2_id = t.p2_id
  WHERE t.mcode IS NOT NULL AND p.admt_date IS NOT NULL GROUP BY 1, 2)
SELECT mcode, year, used,
  CASE WHEN mcode NOT IN (SELECT mcode FROM pharmacy) THEN 0 ELSE (SELECT qty FROM pharmacy WHERE pharmacy.mcode = used.mcode) END
    - sum(used) OVER (PARTITION BY mcode ORDER BY year) AS qty_after
FROM used
