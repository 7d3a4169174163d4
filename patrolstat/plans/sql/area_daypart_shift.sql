-- Shares of each part of the day in the first and last five years of the table, per area.
WITH dated AS (
  SELECT area, time_occ // 100 * 60 + time_occ % 100 AS minutes, year(coalesce(
    try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'),
    try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S'))) AS y FROM incidents
), parts AS (
  SELECT area, y, CASE WHEN minutes BETWEEN 300 AND 719 THEN 'Morning' WHEN minutes BETWEEN 720 AND 1019 THEN 'Afternoon'
    WHEN minutes BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS part_of_day FROM dated WHERE y IS NOT NULL
), counts AS (
  SELECT area, part_of_day, count(*) FILTER (y < (SELECT min(y) FROM parts) + 5) AS f,
    count(*) FILTER (y > (SELECT max(y) FROM parts) - 5) AS l FROM parts GROUP BY ALL
), shares AS (
  SELECT *, f / nullif(sum(f) OVER (PARTITION BY area), 0) AS fs, l / nullif(sum(l) OVER (PARTITION BY area), 0) AS ls FROM counts
)
SELECT area, part_of_day, f AS first_incidents, l AS last_incidents, fs AS first_share, ls AS last_share, ls - fs AS change
FROM shares WHERE f + l > 0
