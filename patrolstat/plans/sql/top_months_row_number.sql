-- Busiest three months of each year, integer year and month, ties to the earlier month.
SELECT Year, Month, crime_total, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT Year, Month, crime_total,
         row_number() OVER (PARTITION BY Year ORDER BY crime_total DESC, Month ASC NULLS FIRST) AS ranking
  FROM (SELECT CASE WHEN regexp_matches(trim(substring(date_occ, 7, 4)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substring(date_occ, 7, 4)) AS INTEGER) END AS Year, CASE WHEN regexp_matches(trim(substring(date_occ, 1, 2)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substring(date_occ, 1, 2)) AS INTEGER) END AS Month,
               count(*) AS crime_total
        FROM incidents GROUP BY 1, 2) c
) r WHERE ranking <= 3 ORDER BY Year NULLS FIRST, ranking
