SELECT room_no AS room, count(room_no) AS frequency, round(avg(duration)) AS avg_duration
FROM class2_patient GROUP BY room_no
ORDER BY count(room_no) DESC, room_no ASC NULLS LAST LIMIT 1
