-- Addresses with incidents in at least three occurrence years.
SELECT address, CAST(count(DISTINCT year) AS INTEGER) AS years, count(*) AS incidents,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS address,
             CAST(year(CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'), try_strptime(trim(date_occ), '%m/%d/%Y'), try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS INTEGER) AS year FROM incidents) t
WHERE year IS NOT NULL AND address IS NOT NULL
GROUP BY address HAVING count(DISTINCT year) >= 3
