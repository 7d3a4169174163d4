-- Rows with both coordinates known and non-zero.
SELECT dr_no, source_file, status, lat, lon FROM incidents WHERE (lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)
