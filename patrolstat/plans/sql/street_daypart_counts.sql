-- Street incidents per part of the day, time compared with minute bounds as stored.
SELECT CASE WHEN time_occ BETWEEN 300 AND 719 THEN 'Morning' WHEN time_occ BETWEEN 720 AND 1019 THEN 'Afternoon' WHEN time_occ BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS PartOfDay, count(*) AS count FROM incidents WHERE premis_desc = 'STREET'
GROUP BY 1 ORDER BY count DESC
