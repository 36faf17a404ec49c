SELECT room_no, count(*) AS n_admissions, count(DISTINCT p2_id) AS n_patients,
  avg(duration) AS avg_duration, CAST(sum(duration) AS BIGINT) AS total_days
FROM class2_patient WHERE room_no IS NOT NULL GROUP BY room_no
