WITH RECURSIVE given AS (SELECT DISTINCT p2_id, tcode FROM treating WHERE p2_id IS NOT NULL AND tcode IS NOT NULL),
patients AS (SELECT count(DISTINCT p2_id) AS n FROM given),
shares AS (SELECT tcode, count(*) / any_value(n) AS share FROM given, patients GROUP BY tcode),
sets AS (
  SELECT p2_id, tcode AS treatments, tcode AS last, 1 AS size, share AS by_chance FROM given JOIN shares USING (tcode)
  UNION ALL
  SELECT s.p2_id, s.treatments || ',' || g.tcode, g.tcode, s.size + 1, s.by_chance * share
  FROM sets s JOIN given g ON g.p2_id = s.p2_id AND g.tcode > s.last JOIN shares ON shares.tcode = g.tcode)
SELECT treatments, count(*) AS n_patients, count(*) / any_value(n) / any_value(by_chance) AS lift
FROM sets, patients WHERE size > 1 GROUP BY treatments HAVING count(*) * 100 >= any_value(n)
