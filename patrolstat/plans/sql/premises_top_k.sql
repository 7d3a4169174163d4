-- Ten premises texts with the most incidents, ties by text.
SELECT CAST(ranking AS INTEGER) AS ranking, premis_desc, incidents FROM (
  SELECT premis_desc, incidents, row_number() OVER (ORDER BY incidents DESC, premis_desc ASC) AS ranking
  FROM (SELECT premis_desc, count(*) AS incidents FROM incidents WHERE premis_desc IS NOT NULL GROUP BY 1) c
) r WHERE ranking <= 10
