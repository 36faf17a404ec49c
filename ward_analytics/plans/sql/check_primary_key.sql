SELECT tran_id, count(*) AS n_rows FROM payment GROUP BY tran_id HAVING count(*) > 1 OR tran_id IS NULL
