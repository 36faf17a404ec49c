WITH e AS (SELECT id, unnest(phones) AS phone FROM person),
d AS (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS dg FROM e WHERE phone IS NOT NULL),
n AS (SELECT id, CASE WHEN length(dg) = 11 AND substr(dg, 1, 1) = '1' THEN substr(dg, 2) ELSE dg END AS phone_digits FROM d)
SELECT DISTINCT id, phone_digits FROM n WHERE length(phone_digits) > 0
