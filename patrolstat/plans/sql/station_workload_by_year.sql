-- Incidents of each station's area per occurrence year, with the share whose weapon code starts with 1.
SELECT s.fid, s.prec, s.division, c.year, c.incidents, c.code_1, c.code_1 / c.incidents AS code_1_share
FROM (SELECT area, CAST(year(d) AS INTEGER) AS year, count(*) AS incidents,
             count(CASE WHEN starts_with(CAST(weapon_used_cd AS VARCHAR), '1') THEN 1 END) AS code_1
      FROM (SELECT area, weapon_used_cd, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM incidents) t
      WHERE d IS NOT NULL GROUP BY 1, 2) c
JOIN stations s ON c.area = s.prec
