-- Each distinct point with its single five-digit zip code, or null on conflict.
SELECT lat, lon, CASE WHEN count(DISTINCT z) = 1 THEN max(z) END AS zip5, CAST(count(DISTINCT z) AS INTEGER) AS n_zip5
FROM (SELECT lat, lon, CASE WHEN regexp_matches(trim(substring(zip_code, 1, 5)), '^[0-9]{5}$') THEN trim(substring(zip_code, 1, 5)) END AS z FROM revgeo) t GROUP BY lat, lon
