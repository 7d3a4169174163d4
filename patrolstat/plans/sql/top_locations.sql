-- Hundred addresses with the most incidents after collapsing padding.
SELECT CAST(ranking AS INTEGER) AS ranking, address, incidents FROM (
  SELECT address, incidents, row_number() OVER (ORDER BY incidents DESC, address ASC) AS ranking
  FROM (SELECT regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS address,
               count(*) AS incidents FROM incidents GROUP BY 1) c
) r WHERE ranking <= 100
