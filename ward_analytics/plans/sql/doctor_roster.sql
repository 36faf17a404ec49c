SELECT dtype, specialization, startdate FROM employee WHERE role = 'doctor'
ORDER BY dtype ASC NULLS LAST
