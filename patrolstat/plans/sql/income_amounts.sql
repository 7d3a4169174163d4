-- Income text read as whole dollars.
SELECT zip_code, community, CASE WHEN regexp_matches(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', ''), '^[0-9]+$') THEN CAST(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', '') AS BIGINT) END AS median_income,
       CASE WHEN CASE WHEN regexp_matches(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', ''), '^[0-9]+$') THEN CAST(regexp_replace(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '\+$', '') AS BIGINT) END IS NOT NULL THEN ends_with(estimated_median_income, '+') END AS open_ended
FROM income
