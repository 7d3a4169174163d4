-- Incidents per premises after folding case and outer white space.
SELECT upper(regexp_replace(premis_desc, '^\s+|\s+$', '', 'g')) AS premises, count(*) AS incidents,
       CAST(count(DISTINCT premis_desc) AS INTEGER) AS variants
FROM incidents WHERE premis_desc IS NOT NULL GROUP BY 1
