-- Incidents per resolved five-digit zip code.
SELECT p.zip5, count(*) AS incidents FROM incidents i JOIN (SELECT lat, lon, CASE WHEN count(DISTINCT z) = 1 THEN max(z) END AS zip5
    FROM (SELECT lat, lon, CASE WHEN regexp_matches(trim(substring(zip_code, 1, 5)), '^[0-9]{5}$') THEN trim(substring(zip_code, 1, 5)) END AS z FROM revgeo) GROUP BY lat, lon) p ON i.lat = p.lat AND i.lon = p.lon
WHERE p.zip5 IS NOT NULL GROUP BY p.zip5
