-- Rows and fields of each source file and of their union without (0, 0) rows.
SELECT 'incidents_2010_2019' AS dataset, count(*) AS rows, 28 AS columns FROM incidents WHERE source_file = 'incidents_2010_2019'
UNION ALL SELECT 'incidents_2020_present', count(*), 28 FROM incidents WHERE source_file = 'incidents_2020_present'
UNION ALL SELECT 'filtered', count(*), 28 FROM incidents WHERE NOT (lat = 0 AND lon = 0)
