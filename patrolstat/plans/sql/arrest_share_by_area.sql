-- Per area: rows, adult or juvenile arrests, and their share.
SELECT area, count(*) AS incidents, CAST(sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) AS BIGINT) AS arrests,
       sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) / count(*) AS arrest_share
FROM incidents GROUP BY area
