-- Rows not at (0, 0); unknown tests drop the row.
SELECT dr_no, source_file, status, lat, lon FROM incidents WHERE NOT (lat = 0 AND lon = 0)
