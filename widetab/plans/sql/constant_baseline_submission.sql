-- the labelled mean for every regression id with no label row at all
WITH lab AS (
    SELECT DISTINCT CAST(trunc(t.id) AS BIGINT) AS id, t.y FROM reg_targets t
    WHERE t.y IS NOT NULL AND NOT (isnan(t.y) OR CAST(t.y AS VARCHAR) IN ('nan', '-nan')) AND t.id = floor(t.id)
      AND CAST(trunc(t.id) AS BIGINT) IN (SELECT id FROM reg_features)
)
SELECT DISTINCT f.id, (SELECT avg(y) FROM lab) AS y FROM reg_features f
WHERE f.id NOT IN (SELECT CAST(trunc(id) AS BIGINT) FROM reg_targets)
