SELECT room_no, count(p2_id) AS freq, avg(duration) AS avg_duration
FROM class2_patient GROUP BY room_no
ORDER BY count(p2_id) DESC, room_no ASC NULLS LAST LIMIT 1
