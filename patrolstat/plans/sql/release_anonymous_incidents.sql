-- Rows released in three passes, each hiding more about those that fewer than five reports share.
WITH given AS (SELECT CAST(year(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S'))) AS INT) AS year,
                      area, CASE WHEN vict_age > 0 THEN CAST(vict_age // 10 * 10 AS INT) END AS age_band, vict_sex AS sex, vict_descent AS descent, crm_cd, dr_no FROM incidents),
first AS (SELECT *, count(DISTINCT dr_no) OVER (PARTITION BY year, area, age_band, sex, descent) AS n FROM given),
second AS (SELECT * REPLACE (count(DISTINCT dr_no) OVER (PARTITION BY year, area, age_band, sex) AS n, '*' AS descent) FROM first WHERE n < 5),
third AS (SELECT * REPLACE (count(DISTINCT dr_no) OVER (PARTITION BY year, area) AS n, '*' AS sex, CAST(NULL AS INT) AS age_band) FROM second WHERE n < 5)
SELECT * EXCLUDE (dr_no, n) FROM (SELECT * FROM first UNION ALL SELECT * FROM second UNION ALL SELECT * FROM third) WHERE n >= 5
