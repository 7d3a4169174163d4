-- Areas with incidents but no station, and precincts without incidents.
SELECT 'area_without_station' AS kind, area AS id, count(*) AS incidents FROM incidents
WHERE area NOT IN (SELECT prec FROM stations WHERE prec IS NOT NULL) GROUP BY area
UNION ALL
SELECT DISTINCT 'station_without_incidents', prec, CAST(0 AS BIGINT) FROM stations
WHERE prec IS NOT NULL AND prec NOT IN (SELECT area FROM incidents WHERE area IS NOT NULL)
