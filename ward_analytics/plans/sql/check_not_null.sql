SELECT tran_id, paydate, amt_due, c_flag, i_flag, cashamt, insid, coverage, insamt, p1_id FROM payment WHERE tran_id IS NULL OR c_flag IS NULL OR i_flag IS NULL
