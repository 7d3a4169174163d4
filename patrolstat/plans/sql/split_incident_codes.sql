-- Every code of five kinds with its most common description and how many there are.
WITH entries AS (
    SELECT 'area' AS kind, CAST(area AS VARCHAR) AS code, area_name AS description FROM incidents
    UNION ALL SELECT 'crime', CAST(crm_cd AS VARCHAR), crm_cd_desc FROM incidents
    UNION ALL SELECT 'premises', CAST(premis_cd AS VARCHAR), premis_desc FROM incidents
    UNION ALL SELECT 'weapon', CAST(weapon_used_cd AS VARCHAR), weapon_desc FROM incidents
    UNION ALL SELECT 'status', status, status_desc FROM incidents),
counted AS (SELECT kind, code, description, count(*) AS n FROM entries WHERE code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY description IS NULL, n DESC, description) AS place FROM counted)
SELECT kind, code, max(CASE WHEN place = 1 THEN description END) AS description,
       count(description) AS descriptions, CAST(sum(n) AS BIGINT) AS incidents
FROM ranked GROUP BY kind, code
