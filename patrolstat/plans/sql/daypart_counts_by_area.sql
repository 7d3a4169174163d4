-- Incidents per area and part of the day, time read as HHMM.
SELECT area, CASE WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 300 AND 719 THEN 'Morning' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 720 AND 1019 THEN 'Afternoon' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS part_of_day, count(*) AS incidents FROM incidents GROUP BY 1, 2
