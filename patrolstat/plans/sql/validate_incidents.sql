-- Failing rows with their sorted reasons.
SELECT dr_no, source_file, status, reasons FROM (
  SELECT dr_no, source_file, status, list_filter([
    CASE WHEN CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE) IS NULL THEN 'bad_date' END,
    CASE WHEN time_occ IS NULL OR time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59 THEN 'bad_time' END,
    CASE WHEN lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 THEN 'no_location' END,
    CASE WHEN coalesce(CAST(COALESCE(try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_rptd), '%m/%d/%Y'), try_strptime(trim(date_rptd), '%Y-%m-%dT%H:%M:%S')) AS DATE) < CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE), false) THEN 'reported_before_occurred' END
  ], lambda x: x IS NOT NULL) AS reasons FROM incidents) t
WHERE len(reasons) > 0
