-- Areas with several spellings, rows per spelling.
SELECT area, area_name, incidents FROM (
  SELECT area, area_name, count(*) AS incidents, count(*) OVER (PARTITION BY area) AS spellings
  FROM incidents GROUP BY area, area_name) c WHERE spellings >= 2
