WITH used AS (SELECT mcode, count(*) AS used FROM treating WHERE mcode IS NOT NULL GROUP BY mcode)
SELECT coalesce(p.mcode, u.mcode) AS mcode, p.mname,
  CAST(CASE WHEN u.mcode IS NULL THEN p.qty WHEN p.mcode IS NULL THEN -u.used ELSE p.qty - u.used END AS INTEGER) AS qty,
  p.expir_date
FROM pharmacy p FULL OUTER JOIN used u ON u.mcode = p.mcode
