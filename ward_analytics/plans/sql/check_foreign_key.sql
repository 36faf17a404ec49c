SELECT tran_id, paydate, amt_due, c_flag, i_flag, cashamt, insid, coverage, insamt, p1_id FROM payment p
WHERE p.p1_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM class1_patient c WHERE c.p1_id = p.p1_id)
