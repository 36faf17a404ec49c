WITH p AS (SELECT id, regexp_replace(regexp_replace(lower(nfc_normalize(fname)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nf, regexp_replace(regexp_replace(lower(nfc_normalize(lname)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nl, dob
           FROM person WHERE dob IS NOT NULL),
g AS (SELECT nf, nl, dob, count(*) AS n FROM p GROUP BY nf, nl, dob)
SELECT a.id AS id_a, b.id AS id_b, g.n AS group_size
FROM p a JOIN p b ON a.nf = b.nf AND a.nl = b.nl AND a.dob = b.dob AND a.id < b.id
JOIN g ON g.nf = a.nf AND g.nl = a.nl AND g.dob = a.dob
