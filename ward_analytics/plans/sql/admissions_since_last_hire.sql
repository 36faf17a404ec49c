SELECT count(*) AS n_admissions FROM class2_patient
WHERE admt_date >= (SELECT max(startdate) FROM employee)
