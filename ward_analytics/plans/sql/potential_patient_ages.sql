SELECT p.fname, p.mname, p.lname, CAST(trunc(((year(TIMESTAMP '2025-01-01 00:00:00') - year(p.dob)) * 12 + month(TIMESTAMP '2025-01-01 00:00:00') - month(p.dob) + CASE WHEN day(TIMESTAMP '2025-01-01 00:00:00') = day(p.dob) OR (day(TIMESTAMP '2025-01-01 00:00:00') = day(last_day(TIMESTAMP '2025-01-01 00:00:00')) AND day(p.dob) = day(last_day(p.dob))) THEN 0.0 ELSE ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(date_trunc('month', TIMESTAMP '2025-01-01 00:00:00'))) - (epoch_us(p.dob) - epoch_us(date_trunc('month', p.dob)))) / 2678400000000.0 END) / 12) AS BIGINT) AS age
FROM (SELECT id, unnest(phones) AS phone FROM person) pc
JOIN (SELECT p1_id FROM record_info GROUP BY p1_id HAVING count(record_no) > 3) t ON t.p1_id = pc.id
JOIN person p ON p.id = pc.id
