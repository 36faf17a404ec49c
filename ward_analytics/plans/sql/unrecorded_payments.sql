SELECT DISTINCT tran_id FROM payment p
WHERE tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM recording r WHERE r.tran_id = p.tran_id)
