-- Per method code: rows listing it, and all its mentions.
WITH rows AS (SELECT row_number() OVER () AS rid, mocodes FROM incidents WHERE mocodes IS NOT NULL),
codes AS (SELECT rid, unnest(string_split_regex(mocodes, '\s+')) AS mocode FROM rows)
SELECT mocode, count(DISTINCT rid) AS incidents, count(*) AS mentions FROM codes WHERE mocode <> '' GROUP BY mocode
