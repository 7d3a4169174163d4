-- Per area, located rows whose coordinates match no reverse-geocoding point.
SELECT area, count(*) AS located, CAST(sum(CASE WHEN hit IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unmatched,
       sum(CASE WHEN hit IS NULL THEN 1 ELSE 0 END) / count(*) AS unmatched_share
FROM (SELECT i.area, p.hit FROM incidents i
      LEFT JOIN (SELECT DISTINCT lat, lon, 1 AS hit FROM revgeo) p ON i.lat = p.lat AND i.lon = p.lon
      WHERE (i.lat IS NOT NULL AND i.lon IS NOT NULL AND i.lat <> 0 AND i.lon <> 0)) t
GROUP BY area
