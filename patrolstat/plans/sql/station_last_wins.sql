-- One station per precinct, the highest fid winning.
SELECT prec, fid, division, x, y FROM (
  SELECT *, row_number() OVER (PARTITION BY prec ORDER BY fid DESC) AS rn FROM stations WHERE prec IS NOT NULL
) t WHERE rn = 1
