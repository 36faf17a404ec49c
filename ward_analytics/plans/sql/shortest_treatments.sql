SELECT tcode, tname, duration FROM treatment
WHERE duration = (SELECT min(duration) FROM treatment)
