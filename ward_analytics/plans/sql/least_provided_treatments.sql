WITH g AS (
  SELECT t.tcode, t.tname, t.duration, count(tr.p2_id) AS n_given
  FROM treatment t LEFT JOIN treating tr ON tr.tcode = t.tcode
  GROUP BY t.tcode, t.tname, t.duration)
SELECT tcode, tname, duration, n_given FROM g WHERE n_given = (SELECT min(n_given) FROM g)
