SELECT count(p.p1_id) AS n_payments, i.provider
FROM payment p JOIN insurance i ON i.insid = p.insid
WHERE p.c_flag = 0 AND p.i_flag = 1 GROUP BY i.provider
