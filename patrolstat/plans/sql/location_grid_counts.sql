-- Incidents per 0.01-degree cell.
SELECT CAST(floor(round(lat * 10000) / 100) AS INTEGER) AS lat_cell,
       CAST(floor(round(lon * 10000) / 100) AS INTEGER) AS lon_cell, count(*) AS incidents
FROM incidents WHERE (lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0) GROUP BY 1, 2
