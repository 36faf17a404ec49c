SELECT r.record_no, r.rdate, r.appt, r.descp, r.p1_id
FROM record_info r JOIN class2_patient c ON r.p1_id = c.p1_id
WHERE CAST(c.admt_date AS DATE) - CAST(r.rdate AS DATE) < 7
