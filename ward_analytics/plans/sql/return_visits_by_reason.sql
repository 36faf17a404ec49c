WITH v AS (SELECT DISTINCT * FROM record_info WHERE p1_id IS NOT NULL AND rdate IS NOT NULL),
m AS (SELECT regexp_replace(regexp_replace(lower(v.descp), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS reason,
        EXISTS (SELECT 1 FROM v w WHERE w.p1_id = v.p1_id AND w.rdate > v.rdate
                AND w.rdate <= v.rdate + INTERVAL 30 DAY) AS ret
      FROM v)
SELECT reason, count(*) AS n_visits, count(CASE WHEN ret THEN 1 END) AS n_returned,
  CAST(count(CASE WHEN ret THEN 1 END) AS DOUBLE) / count(*) AS return_rate
FROM m GROUP BY reason
