-- Per report year, report numbers in both files and on several rows.
SELECT year, count(*) AS reports, CAST(sum(CASE WHEN files = 2 THEN 1 ELSE 0 END) AS BIGINT) AS in_both,
       CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeated
FROM (SELECT dr_no, min(CASE WHEN regexp_matches(trim(substring(date_rptd, 7, 4)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substring(date_rptd, 7, 4)) AS INTEGER) END) AS year, count(DISTINCT source_file) AS files, count(*) AS n
      FROM incidents GROUP BY dr_no) t GROUP BY year
