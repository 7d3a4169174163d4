-- Rows without usable coordinates, placed by their address or else by their reporting district.
WITH rows AS (SELECT *, upper(regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS address,
                     COALESCE(lat <> 0 AND lon <> 0, false) AS located FROM incidents),
ranked AS (SELECT address, lat, lon, row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lat, lon) AS place
           FROM rows WHERE located AND address <> '' GROUP BY address, lat, lon),
district AS (SELECT rpt_dist_no, avg(lat) AS lat, avg(lon) AS lon FROM rows WHERE located GROUP BY rpt_dist_no)
SELECT dr_no, source_file, status,
       CASE WHEN a.address IS NOT NULL THEN 'address' WHEN d.rpt_dist_no IS NOT NULL THEN 'district' ELSE 'none' END AS method,
       COALESCE(a.lat, d.lat) AS new_lat, COALESCE(a.lon, d.lon) AS new_lon
FROM rows r LEFT JOIN ranked a ON a.address = r.address AND a.place = 1 LEFT JOIN district d ON d.rpt_dist_no = r.rpt_dist_no
WHERE NOT located
