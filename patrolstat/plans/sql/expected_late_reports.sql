-- Months multiplied by the growth that later reports brought to older months.
WITH dated AS (SELECT COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS o,
                      COALESCE(try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_rptd), '%m/%d/%Y'), try_strptime(trim(date_rptd), '%Y-%m-%dT%H:%M:%S')) AS r FROM incidents),
delayed AS (SELECT year(o) * 12 + month(o) - 1 AS m, greatest(year(r) * 12 + month(r) - year(o) * 12 - month(o), 0) AS delay FROM dated WHERE o IS NOT NULL AND r IS NOT NULL),
ends AS (SELECT min(m) AS m0, max(m) AS last FROM delayed),
counts AS (SELECT m, delay, count(*) AS n FROM delayed, ends WHERE m + delay <= last GROUP BY ALL),
factors AS (SELECT d, COALESCE(sum(n) FILTER (delay <= d) / nullif(sum(n) FILTER (delay < d), 0), 1) AS factor
            FROM (SELECT unnest(range(1, last - m0 + 1)) AS d, last FROM ends) JOIN counts ON m <= last - d GROUP BY d),
months AS (SELECT m, count(*) FILTER (m + delay <= last) AS reported, count(*) AS actual, any_value(last) AS last FROM delayed, ends GROUP BY m)
SELECT make_date(m // 12, m % 12 + 1, 1) AS month, reported,
       reported * COALESCE((SELECT product(factor) FROM factors WHERE d > last - m), 1) AS expected, actual FROM months
