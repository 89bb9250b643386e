-- features with |r| strictly above 0.2, positioned in rank order
WITH lab AS (
    SELECT DISTINCT CAST(trunc(id) AS BIGINT) AS id, y FROM reg_targets
    WHERE y IS NOT NULL AND NOT (isnan(y) OR CAST(y AS VARCHAR) IN ('nan', '-nan')) AND id = floor(id)
), f AS (SELECT DISTINCT * FROM reg_features),
long AS (FROM f UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^x[0-9]+$')))),
j AS (
    SELECT CAST(substr(name, 2) AS INTEGER) AS feature, name,
           CASE WHEN (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(x AS DOUBLE) END AS x, lab.y
    FROM long JOIN lab USING (id)
), r AS (
    SELECT feature, name,
           CASE WHEN count(x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
    FROM j GROUP BY feature, name
)
SELECT feature, name, r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS position
FROM r WHERE r IS NOT NULL AND abs(r) > 0.2
