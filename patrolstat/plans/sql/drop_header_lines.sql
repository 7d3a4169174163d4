-- Every line that is not a copy of its file's header.
SELECT r.file_name, r.line_no, r.line FROM raw_lines r
LEFT JOIN (SELECT file_name, regexp_replace(line, '\r$', '') AS header FROM raw_lines WHERE line_no = 0) h
  ON r.file_name = h.file_name
WHERE h.header IS NULL OR regexp_replace(r.line, '\r$', '') <> h.header
