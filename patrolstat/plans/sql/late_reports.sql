-- Rows reported more than a year after they occurred.
SELECT dr_no, source_file, status, o AS occ_date, r AS rptd_date, CAST(r - o AS INTEGER) AS delay_days
FROM (SELECT dr_no, source_file, status, CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS o, CAST(COALESCE(try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_rptd), '%m/%d/%Y'), try_strptime(trim(date_rptd), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS r FROM incidents) t
WHERE o IS NOT NULL AND r IS NOT NULL AND r - o > 365
