-- Per year of characters 7-10, rows at times 1200 and 1 and with no time.
SELECT CASE WHEN regexp_matches(trim(substring(date_occ, 7, 4)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substring(date_occ, 7, 4)) AS INTEGER) END AS year, count(*) AS incidents,
       CAST(sum(CASE WHEN time_occ = 1200 THEN 1 ELSE 0 END) AS BIGINT) AS at_noon,
       CAST(sum(CASE WHEN time_occ = 1 THEN 1 ELSE 0 END) AS BIGINT) AS at_0001,
       CAST(sum(CASE WHEN time_occ IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_time,
       (sum(CASE WHEN time_occ = 1200 THEN 1 ELSE 0 END) + sum(CASE WHEN time_occ = 1 THEN 1 ELSE 0 END)) / count(*) AS default_share
FROM incidents GROUP BY 1
