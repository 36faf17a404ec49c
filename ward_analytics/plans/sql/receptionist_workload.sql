WITH pairs AS (SELECT DISTINCT recep_id, tran_id FROM recording)
SELECT recep_id, count(tran_id) AS n_recorded,
  count(CASE WHEN NOT EXISTS (SELECT 1 FROM payment p WHERE p.tran_id = pairs.tran_id) THEN 1 END) AS n_unmatched,
  coalesce(recep_id IN (SELECT id FROM employee WHERE role = 'receptionist' AND id IS NOT NULL), false) AS is_receptionist
FROM pairs GROUP BY recep_id
