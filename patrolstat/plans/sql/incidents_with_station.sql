-- Every pair of an incident row and a station of its area.
SELECT i.dr_no, i.source_file, i.status, i.area, i.lat, i.lon, s.prec, s.fid, s.division, s.y, s.x
FROM incidents i JOIN stations s ON i.area = s.prec
