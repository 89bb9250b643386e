-- constant-mean regressor on ten unshuffled folds (rank of id mod 10), per fold and pooled
WITH lab AS (
    SELECT DISTINCT CAST(trunc(t.id) AS BIGINT) AS id, t.y FROM reg_targets t
    WHERE t.y IS NOT NULL AND NOT (isnan(t.y) OR CAST(t.y AS VARCHAR) IN ('nan', '-nan')) AND t.id = floor(t.id)
      AND CAST(trunc(t.id) AS BIGINT) IN (SELECT id FROM reg_features)
), r AS (SELECT id, y, CAST((row_number() OVER (ORDER BY id) - 1) % 10 AS INTEGER) AS fold FROM lab),
fs AS (SELECT fold, sum(y) AS s, count(*) AS c FROM r GROUP BY fold),
tot AS (SELECT sum(s) AS ts, sum(c) AS tc FROM fs),
p AS (SELECT r.*, (tot.ts - fs.s) / (tot.tc - fs.c) AS pred FROM r JOIN fs USING (fold), tot),
per AS (
    SELECT fold, CAST(count(*) AS BIGINT) AS rows,
           1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*) + 1e-14) AS r2
    FROM p GROUP BY fold
), pooled AS (
    SELECT -1 AS fold, CAST(count(*) AS BIGINT) AS rows,
           1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*) + 1e-14) AS r2 FROM p
), allr AS (SELECT * FROM per UNION ALL SELECT * FROM pooled)
SELECT CAST(fold AS INTEGER) AS fold, rows, r2, (SELECT avg(r2) FROM per) AS mean_r2 FROM allr
