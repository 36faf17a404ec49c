SELECT r.record_no, r.rdate, r.appt, r.descp, r.p1_id
FROM record_info r JOIN class2_patient c ON r.p1_id = c.p2_id
WHERE (epoch_us(c.admt_date) - epoch_us(r.rdate)) <= 7 * 86400000000
