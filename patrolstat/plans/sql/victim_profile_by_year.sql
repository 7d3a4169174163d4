-- Incidents per occurrence year, victim sex and descent.
SELECT CAST(year(CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS INTEGER) AS year, vict_sex, vict_descent, count(*) AS incidents
FROM incidents WHERE CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) IS NOT NULL GROUP BY 1, 2, 3
