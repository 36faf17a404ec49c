SELECT DISTINCT mcode, mname FROM pharmacy
WHERE qty < 1000 OR expir_date <= TIMESTAMP '2025-01-01 00:00:00' + INTERVAL 31 DAY
