SELECT ph.mcode, count(t.mcode) AS n_given, count(DISTINCT t.p2_id) AS n_patients, ph.qty,
  (coalesce(ph.qty < 1000, false) OR coalesce(ph.expir_date <= TIMESTAMP '2025-01-01 00:00:00' + INTERVAL 31 DAY, false)) AS reorder
FROM pharmacy ph LEFT JOIN treating t ON t.mcode = ph.mcode GROUP BY ph.mcode, ph.qty, ph.expir_date
