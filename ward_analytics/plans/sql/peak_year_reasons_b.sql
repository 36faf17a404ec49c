SELECT strftime(rdate, '%Y') AS visit_year, descp FROM record_info
WHERE strftime(rdate, '%Y') = (SELECT strftime(rdate, '%Y') FROM record_info GROUP BY 1
                               ORDER BY count(record_no) DESC, 1 ASC NULLS LAST LIMIT 1)
