-- Incidents per hour of occurrence (HHMM div 100).
SELECT CAST(time_occ // 100 AS INTEGER) AS hour, count(*) AS incidents FROM incidents GROUP BY 1
