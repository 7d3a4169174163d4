-- Each premises text's share of a year's incidents and its change from the year before.
WITH c AS (
  SELECT premis_desc, CAST(year(d) AS INTEGER) AS year, count(*) AS incidents
  FROM (SELECT premis_desc, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM incidents) t
  WHERE d IS NOT NULL AND premis_desc IS NOT NULL GROUP BY 1, 2),
s AS (SELECT premis_desc, year, incidents, incidents / sum(incidents) OVER (PARTITION BY year) AS share FROM c)
SELECT a.premis_desc, a.year, a.incidents, a.share, b.share AS prev_share, a.share - b.share AS share_change
FROM s a LEFT JOIN s b ON b.premis_desc = a.premis_desc AND b.year = a.year - 1
