-- Incidents per year in the 100 busiest cells of the year before and in the year's own.
WITH dated AS (SELECT year(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S'))) AS year,
                      floor(round(lat * 10000) / 100) AS a, floor(round(lon * 10000) / 100) AS b FROM incidents WHERE lat <> 0 AND lon <> 0),
counts AS (SELECT year, a, b, count(*) AS n FROM dated WHERE year IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, a, b) AS place FROM counts)
SELECT CAST(r.year AS INT) AS year, CAST(sum(r.n) AS BIGINT) AS incidents, CAST(COALESCE(sum(r.n) FILTER (p.place <= 100), 0) AS BIGINT) AS caught,
       CAST(sum(r.n) FILTER (r.place <= 100) AS BIGINT) AS best, COALESCE(sum(r.n) FILTER (p.place <= 100), 0) / sum(r.n) FILTER (r.place <= 100) AS ratio
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.a = r.a AND p.b = r.b
WHERE r.year - 1 IN (SELECT year FROM counts) GROUP BY r.year
