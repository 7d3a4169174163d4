-- Per area: rows, rows with a weapon, rows with a code starting with 1, weapon share.
SELECT area, count(*) AS incidents, count(weapon_used_cd) AS with_weapon,
       CAST(sum(CASE WHEN coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false) THEN 1 ELSE 0 END) AS BIGINT) AS code_1,
       count(weapon_used_cd) / count(*) AS weapon_share
FROM incidents GROUP BY area
