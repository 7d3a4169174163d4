-- Weeks with more incidents than the mean of the 52 before plus three deviations; every week of every area gets a row.
WITH dated AS (SELECT area, CAST(date_trunc('week', CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS DATE) AS week_start FROM incidents),
counts AS (SELECT area, week_start, count(*) AS n FROM dated WHERE week_start IS NOT NULL GROUP BY ALL),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM counts),
filled AS (SELECT a.area, w.week_start, COALESCE(n, 0) AS n
           FROM (SELECT DISTINCT area FROM counts) a CROSS JOIN weeks w LEFT JOIN counts c ON c.area = a.area AND c.week_start = w.week_start),
based AS (SELECT *, row_number() OVER own AS number, avg(n) OVER base AS baseline_mean, stddev_samp(n) OVER base AS baseline_sd FROM filled
          WINDOW own AS (PARTITION BY area ORDER BY week_start),
                 base AS (PARTITION BY area ORDER BY week_start ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT area, week_start, n AS incidents, baseline_mean, baseline_sd FROM based
WHERE number > 52 AND n > baseline_mean + 3 * baseline_sd
