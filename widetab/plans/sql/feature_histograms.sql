-- ten equal-width bins per regression feature over all distinct rows
WITH f AS (SELECT DISTINCT * FROM reg_features),
long AS (FROM f UNPIVOT (x FOR name IN (COLUMNS('^x[0-9]+$')))),
c AS (SELECT CAST(substr(name, 2) AS INTEGER) AS feature, CAST(x AS DOUBLE) AS x FROM long WHERE NOT (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))),
rg AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM c GROUP BY feature)
SELECT feature,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 10.0)), 9) END AS INTEGER) AS bin,
       lo, hi, CAST(count(*) AS BIGINT) AS count
FROM c JOIN rg USING (feature) GROUP BY ALL
