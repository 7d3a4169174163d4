-- A month's rank is one more than the number of months of its year with more incidents.
WITH monthly AS (
  SELECT date_occ[7:10] AS y, date_occ[1:2] AS m, count(*) AS n FROM incidents GROUP BY ALL
)
SELECT a.y AS "Year", a.m AS "Month", a.n AS crime_total, CAST(1 + count(b.n) AS INTEGER) AS ranking
FROM monthly a LEFT JOIN monthly b ON a.y IS NOT DISTINCT FROM b.y AND b.n > a.n
GROUP BY a.y, a.m, a.n HAVING count(b.n) < 3 ORDER BY a.y NULLS FIRST, ranking
