-- Every income zip code with its largest readable income and its incidents.
WITH inc AS (SELECT zip_code, max(CASE WHEN regexp_matches(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', ''), '^[0-9]+$') THEN CAST(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', '') AS BIGINT) END) AS median_income FROM income GROUP BY zip_code),
counts AS (SELECT CAST(p.zip5 AS INTEGER) AS zip_code, count(*) AS n FROM incidents i
           JOIN (SELECT lat, lon, CASE WHEN count(DISTINCT z) = 1 THEN max(z) END AS zip5
    FROM (SELECT lat, lon, CASE WHEN regexp_matches(trim(substring(zip_code, 1, 5)), '^[0-9]{5}$') THEN trim(substring(zip_code, 1, 5)) END AS z FROM revgeo) GROUP BY lat, lon) p ON i.lat = p.lat AND i.lon = p.lon WHERE p.zip5 IS NOT NULL GROUP BY 1)
SELECT inc.zip_code, inc.median_income, coalesce(counts.n, 0) AS incidents
FROM inc LEFT JOIN counts ON inc.zip_code = counts.zip_code
