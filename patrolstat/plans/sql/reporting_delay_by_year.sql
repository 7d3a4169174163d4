-- Mean and largest reporting delay in days per occurrence year.
SELECT CAST(year(o) AS INTEGER) AS year, count(*) AS incidents, avg(r - o) AS mean_delay_days,
       CAST(max(r - o) AS INTEGER) AS max_delay_days
FROM (SELECT CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS o, CAST(COALESCE(try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_rptd), '%m/%d/%Y'), try_strptime(trim(date_rptd), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS r FROM incidents) t
WHERE o IS NOT NULL AND r IS NOT NULL GROUP BY 1
