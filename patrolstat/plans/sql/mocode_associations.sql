-- Pairs of method codes on the same row, with their lift over independence.
WITH numbered AS (SELECT row_number() OVER () AS id, mocodes FROM incidents),
codes AS (SELECT DISTINCT id, code FROM (SELECT id, unnest(regexp_split_to_array(mocodes, '\s+')) AS code FROM numbered) WHERE code <> ''),
single AS (SELECT code, count(*) AS n FROM codes GROUP BY code),
pairs AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS together FROM codes x JOIN codes y ON x.id = y.id AND x.code < y.code GROUP BY ALL)
SELECT code_a, code_b, together,
       together::DOUBLE * (SELECT count(DISTINCT id) FROM codes) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b
