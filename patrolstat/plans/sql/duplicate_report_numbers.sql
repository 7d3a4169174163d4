-- Report numbers on two or more rows, with distinct versions and file presence.
SELECT dr_no, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM incidents j WHERE j.dr_no = i.dr_no)) AS n_versions,
       count(DISTINCT source_file) = 2 AS in_both_files
FROM incidents i GROUP BY dr_no HAVING count(*) >= 2
