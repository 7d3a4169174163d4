-- Incidents per area and year against the same area's previous year.
WITH c AS (SELECT area, CAST(year(d) AS INTEGER) AS year, count(*) AS incidents
           FROM (SELECT area, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM incidents) t WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT c.area, c.year, c.incidents, p.incidents AS prev_incidents,
       (c.incidents - p.incidents) / p.incidents AS change
FROM c LEFT JOIN c p ON p.area IS NOT DISTINCT FROM c.area AND p.year = c.year - 1
