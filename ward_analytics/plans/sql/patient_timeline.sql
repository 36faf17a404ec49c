WITH stays AS (SELECT DISTINCT p2_id, admission_no, admt_date, admt_date + to_days(duration) AS until FROM admission),
events AS (
  SELECT p1_id AS patient, rdate AS event_time, 'visit' AS kind, CAST(record_no AS VARCHAR) AS event_id
  FROM (SELECT DISTINCT * FROM record_info)
  UNION ALL SELECT p2_id, admt_date, 'admission', CAST(admission_no AS VARCHAR) FROM stays
  UNION ALL SELECT p2_id, until, 'discharge', CAST(admission_no AS VARCHAR) FROM stays
  UNION ALL SELECT p1_id, paydate, 'bill', tran_id FROM (SELECT DISTINCT * FROM payment))
SELECT patient, row_number() OVER (PARTITION BY patient ORDER BY event_time, kind, event_id) AS seq, event_time, kind, event_id,
  EXISTS (SELECT 1 FROM stays s WHERE s.p2_id = e.patient AND e.event_time BETWEEN s.admt_date AND s.until) AS in_stay
FROM events e WHERE patient IS NOT NULL AND event_time IS NOT NULL
