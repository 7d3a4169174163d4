-- Monthly counts per area with the mean over the month and the two before it.
WITH c AS (SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incidents
           FROM (SELECT area, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM incidents) t WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.area, a.year, a.month, a.incidents, sum(b.incidents) / 3.0 AS rolling_mean
FROM c a JOIN c b ON b.area IS NOT DISTINCT FROM a.area
  AND (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 0 AND 2
GROUP BY a.area, a.year, a.month, a.incidents
