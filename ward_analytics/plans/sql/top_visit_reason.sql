SELECT descp FROM (SELECT descp FROM record_info GROUP BY descp ORDER BY count(record_no) DESC, descp ASC NULLS LAST LIMIT 1) t
