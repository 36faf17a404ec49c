SELECT descp FROM record_info
WHERE year(rdate) = (SELECT year(rdate) FROM record_info GROUP BY year(rdate)
                     ORDER BY count(*) DESC, year(rdate) ASC NULLS LAST LIMIT 1)
