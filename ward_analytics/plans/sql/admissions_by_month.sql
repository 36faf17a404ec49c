SELECT CAST(year(admt_date) AS INTEGER) AS year, CAST(month(admt_date) AS INTEGER) AS month,
  count(*) AS n_admissions, count(DISTINCT p2_id) AS n_patients, count(emp_id) AS n_staff_admissions,
  avg(duration) AS avg_stay
FROM (SELECT DISTINCT * FROM class2_patient) a
WHERE admt_date IS NOT NULL GROUP BY 1, 2
