-- Rows by the form their occurrence date is written in.
SELECT CASE WHEN date_occ IS NULL THEN 'null'
            WHEN regexp_matches(date_occ, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$') THEN 'standard'
            WHEN regexp_matches(date_occ, '^\s|\s$') THEN 'padded'
            WHEN regexp_matches(date_occ, '^\d{1,2}/\d{1,2}/\d{4}$') THEN 'short'
            WHEN regexp_matches(date_occ, '^\d{4}-\d{2}-\d{2}(T.*)?$') THEN 'iso'
            ELSE 'other' END AS form, count(*) AS rows
FROM incidents GROUP BY 1
