WITH pairs AS (SELECT DISTINCT tcode, p2_id FROM treating WHERE tcode IS NOT NULL AND p2_id IS NOT NULL),
s AS (SELECT DISTINCT * FROM class2_patient)
SELECT pairs.tcode, count(DISTINCT pairs.p2_id) AS n_patients, avg(s.duration) AS avg_stay,
  CAST(median(s.duration) AS DOUBLE) AS median_stay
FROM pairs LEFT JOIN s ON s.p2_id = pairs.p2_id GROUP BY pairs.tcode
