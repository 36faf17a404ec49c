SELECT CAST(year(rdate) AS INTEGER) AS year, descp, count(*) AS n_visits
FROM record_info GROUP BY 1, 2
