-- Rows per source file and occurrence year; older years in the newer file are late.
SELECT source_file, year, incidents, coalesce(source_file = 'incidents_2020_present' AND year < 2020, false) AS late FROM (
  SELECT source_file, CAST(year(CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS INTEGER) AS year, count(*) AS incidents FROM incidents GROUP BY 1, 2) c
