SELECT tcode FROM (SELECT tcode FROM treating GROUP BY tcode ORDER BY count(p2_id) DESC, tcode ASC NULLS LAST LIMIT 1) t
