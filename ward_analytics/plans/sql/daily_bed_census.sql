WITH s AS (SELECT DISTINCT * FROM class2_patient WHERE admt_date IS NOT NULL),
occ AS (SELECT CAST(admt_date AS DATE) + CAST(unnest(generate_series(0, greatest(duration, 1) - 1)) AS INTEGER) AS day
        FROM s WHERE duration IS NOT NULL),
ih AS (SELECT day, count(*) AS n FROM occ GROUP BY day),
adm AS (SELECT CAST(admt_date AS DATE) AS day, count(*) AS n FROM s GROUP BY 1)
SELECT coalesce(ih.day, adm.day) AS day, coalesce(ih.n, 0) AS n_in_house, coalesce(adm.n, 0) AS n_admitted
FROM ih FULL OUTER JOIN adm ON ih.day = adm.day
