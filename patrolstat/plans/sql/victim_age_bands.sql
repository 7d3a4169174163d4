-- Ten-year victim age bands; unknown ages (0 or below, null) in one null band.
SELECT CASE WHEN vict_age >= 1 THEN CAST(10 * (vict_age // 10) AS INTEGER) END AS age_band, count(*) AS incidents
FROM incidents GROUP BY 1
