-- per run: mean of per-member dev balanced accuracy and the pooled balanced accuracy
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), lab AS (SELECT DISTINCT id, y FROM cls_targets WHERE y IN (0, 1, 2)),
d AS (
    SELECT m.run_id, m.member, lab.y AS label,
           CAST(list_position(m.probability, list_max(m.probability)) - 1 AS INTEGER) AS pred
    FROM member_predictions m JOIN lab USING (id) ANTI JOIN bad USING (run_id, member)
    WHERE m.split = 'dev'
), pm AS (
    SELECT run_id, member, avg(hit / n) AS ba FROM (
        SELECT run_id, member, label, count(*) AS n, count(*) FILTER (WHERE label = pred) AS hit
        FROM d GROUP BY run_id, member, label) GROUP BY run_id, member
), pooled AS (
    SELECT run_id, avg(hit / n) AS pooled_score FROM (
        SELECT run_id, label, count(*) AS n, count(*) FILTER (WHERE label = pred) AS hit
        FROM d GROUP BY run_id, label) GROUP BY run_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS members, avg(ba) AS mean_score, any_value(pooled_score) AS pooled_score
FROM pm JOIN pooled USING (run_id) GROUP BY run_id
