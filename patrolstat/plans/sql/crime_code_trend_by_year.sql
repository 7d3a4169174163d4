-- Incidents per year and crime code with the code's share of the year.
SELECT year, crm_cd, incidents, incidents / sum(incidents) OVER (PARTITION BY year) AS share FROM (
  SELECT CAST(year(CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS INTEGER) AS year, crm_cd, count(*) AS incidents
  FROM incidents WHERE CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) IS NOT NULL GROUP BY 1, 2) c
