SELECT r.descp, t.tcode, count(DISTINCT r.p1_id) AS n_patients
FROM record_info r JOIN treating t ON t.p2_id = r.p1_id
WHERE r.descp IS NOT NULL AND t.tcode IS NOT NULL GROUP BY r.descp, t.tcode
