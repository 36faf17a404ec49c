SELECT p.fname, p.lname
FROM employee e JOIN person p ON p.id = e.id JOIN class2_patient c ON c.p2_id = e.id
WHERE ((year(c.admt_date) - year(e.startdate)) * 12 + month(c.admt_date) - month(e.startdate) + CASE WHEN day(c.admt_date) = day(e.startdate) OR (day(c.admt_date) = day(last_day(c.admt_date)) AND day(e.startdate) = day(last_day(e.startdate))) THEN 0.0 ELSE ((epoch_us(c.admt_date) - epoch_us(date_trunc('month', c.admt_date))) - (epoch_us(e.startdate) - epoch_us(date_trunc('month', e.startdate)))) / 2678400000000.0 END) <= 3
