-- Street incidents per part of the day, time read as HHMM.
SELECT CASE WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 300 AND 719 THEN 'Morning' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 720 AND 1019 THEN 'Afternoon' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS PartOfDay, count(*) AS count FROM incidents WHERE premis_desc = 'STREET'
GROUP BY 1 ORDER BY count DESC
