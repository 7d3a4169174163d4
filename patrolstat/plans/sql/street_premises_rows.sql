-- Rows whose premises text is exactly STREET.
SELECT dr_no, source_file, status, time_occ, premis_desc FROM incidents WHERE premis_desc = 'STREET'
