-- Per area and occurrence year, rows with both dates readable and the share reported over 30 days late.
SELECT area, CAST(year(o) AS INTEGER) AS year, count(*) AS incidents,
       count(CASE WHEN r - o > 30 THEN 1 END) AS late,
       count(CASE WHEN r - o > 30 THEN 1 END) / count(*) AS late_share
FROM (SELECT area, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS o, CAST(COALESCE(try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_rptd), '%m/%d/%Y'), try_strptime(trim(date_rptd), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS r FROM incidents) t
WHERE o IS NOT NULL AND r IS NOT NULL
GROUP BY 1, 2
