-- Per part of the day: rows, rows with a weapon, rows whose weapon code starts with 1.
SELECT CASE WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 300 AND 719 THEN 'Morning' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 720 AND 1019 THEN 'Afternoon' WHEN ((time_occ // 100) * 60 + time_occ % 100) BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS part_of_day, count(*) AS incidents, count(weapon_used_cd) AS with_weapon,
       CAST(sum(CASE WHEN coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false) THEN 1 ELSE 0 END) AS BIGINT) AS code_1
FROM incidents GROUP BY 1
