-- Victim descent counts of 2015 incidents in the three richest and three poorest zips.
WITH inc AS (SELECT zip_code, max(CASE WHEN regexp_matches(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', ''), '^[0-9]+$') THEN CAST(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', '') AS BIGINT) END) AS median_income FROM income GROUP BY zip_code),
rows AS (SELECT CAST(p.zip5 AS INTEGER) AS zip_code, i.vict_descent FROM incidents i
         JOIN (SELECT lat, lon, CASE WHEN count(DISTINCT z) = 1 THEN max(z) END AS zip5
    FROM (SELECT lat, lon, CASE WHEN regexp_matches(trim(substring(zip_code, 1, 5)), '^[0-9]{5}$') THEN trim(substring(zip_code, 1, 5)) END AS z FROM revgeo) GROUP BY lat, lon) p ON i.lat = p.lat AND i.lon = p.lon
         WHERE p.zip5 IS NOT NULL AND year(CAST(COALESCE(try_strptime(trim(i.date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(i.date_occ), '%m/%d/%Y'), try_strptime(trim(i.date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) = 2015 AND i.vict_descent IS NOT NULL),
zips AS (SELECT z.zip_code, inc.median_income,
                row_number() OVER (ORDER BY inc.median_income DESC, z.zip_code) AS h,
                row_number() OVER (ORDER BY inc.median_income ASC, z.zip_code) AS l
         FROM (SELECT DISTINCT zip_code FROM rows) z JOIN inc ON z.zip_code = inc.zip_code
         WHERE inc.median_income IS NOT NULL),
groups AS (SELECT zip_code, CASE WHEN h <= 3 THEN 'high' ELSE 'low' END AS income_group FROM zips WHERE h <= 3 OR l <= 3)
SELECT g.income_group, r.vict_descent, count(*) AS victims FROM rows r JOIN groups g ON r.zip_code = g.zip_code
GROUP BY 1, 2
