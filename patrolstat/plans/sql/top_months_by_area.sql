-- Three busiest months per area and year, ties to the earlier month.
SELECT area, year, month, incidents, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT area, year, month, incidents,
         row_number() OVER (PARTITION BY area, year ORDER BY incidents DESC, month ASC) AS ranking
  FROM (SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incidents
        FROM (SELECT area, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM incidents) t WHERE d IS NOT NULL GROUP BY 1, 2, 3) c
) r WHERE ranking <= 3
