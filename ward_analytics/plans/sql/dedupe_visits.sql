SELECT DISTINCT record_no, rdate, appt, descp, p1_id FROM record_info
