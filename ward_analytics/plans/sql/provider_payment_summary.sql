SELECT i.provider, count(*) AS n_bills,
  count(CASE WHEN p.c_flag = 0 AND p.i_flag = 1 THEN 1 END) AS n_insurance_only,
  count(DISTINCT CASE WHEN p.c_flag = 0 AND p.i_flag = 1 THEN p.p1_id END) AS n_patients,
  CAST(sum(CASE WHEN regexp_full_match(trim(p.insamt), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(p.insamt) AS DECIMAL(38,2)) END) AS DECIMAL(38,2)) AS insured_total
FROM payment p JOIN insurance i ON i.insid = p.insid GROUP BY i.provider
