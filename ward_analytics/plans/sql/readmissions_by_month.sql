WITH a AS (SELECT DISTINCT * FROM class2_patient WHERE p2_id IS NOT NULL AND admt_date IS NOT NULL),
n AS (SELECT a.*, (SELECT min(b.admt_date) FROM a b WHERE b.p2_id = a.p2_id AND b.admt_date > a.admt_date) AS next_adm
      FROM a),
m AS (SELECT admt_date,
        duration IS NOT NULL AND next_adm IS NOT NULL
          AND next_adm <= admt_date + to_days(duration) + INTERVAL 30 DAY AS readmitted
      FROM n)
SELECT CAST(year(admt_date) AS INTEGER) AS year, CAST(month(admt_date) AS INTEGER) AS month,
  count(*) AS n_admissions, count(CASE WHEN readmitted THEN 1 END) AS n_readmitted,
  CAST(count(CASE WHEN readmitted THEN 1 END) AS DOUBLE) / count(*) AS readmission_rate
FROM m GROUP BY 1, 2
