-- Five most frequent crime codes per area, ties to the smaller code.
SELECT area, CAST(ranking AS INTEGER) AS ranking, crm_cd, incidents FROM (
  SELECT area, crm_cd, incidents, row_number() OVER (PARTITION BY area ORDER BY incidents DESC, crm_cd ASC NULLS FIRST) AS ranking
  FROM (SELECT area, crm_cd, count(*) AS incidents FROM incidents GROUP BY 1, 2) c
) r WHERE ranking <= 5
