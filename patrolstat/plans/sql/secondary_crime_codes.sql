-- Crime codes per ranked slot.
SELECT crm_cd, CAST(slot AS INTEGER) AS slot, count(*) AS incidents FROM (
  SELECT crm_cd_1 AS crm_cd, 1 AS slot FROM incidents UNION ALL
  SELECT crm_cd_2, 2 FROM incidents UNION ALL
  SELECT crm_cd_3, 3 FROM incidents UNION ALL
  SELECT crm_cd_4, 4 FROM incidents
) s WHERE crm_cd IS NOT NULL GROUP BY 1, 2
