-- per run and kept member i: balanced accuracy over pooled dev rows of kept members 0..i
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), lab AS (SELECT DISTINCT id, y FROM cls_targets WHERE y IN (0, 1, 2)),
mem AS (SELECT DISTINCT run_id, member FROM member_predictions ANTI JOIN bad USING (run_id, member)),
d AS (
    SELECT m.run_id, m.member, lab.y AS label,
           CAST(list_position(m.probability, list_max(m.probability)) - 1 AS INTEGER) AS pred
    FROM member_predictions m JOIN lab USING (id) ANTI JOIN bad USING (run_id, member)
    WHERE m.split = 'dev'
), c AS (
    SELECT run_id, member, label, count(*) AS n, count(*) FILTER (WHERE label = pred) AS hit
    FROM d GROUP BY run_id, member, label
), grid AS (SELECT run_id, member, label FROM mem, (VALUES (0), (1), (2)) t(label)),
full_ AS (
    SELECT g.run_id, g.member, g.label, coalesce(c.n, 0) AS n, coalesce(c.hit, 0) AS hit
    FROM grid g LEFT JOIN c USING (run_id, member, label)
), cum AS (
    SELECT run_id, member, label,
           sum(n) OVER (PARTITION BY run_id, label ORDER BY member) AS cn,
           sum(hit) OVER (PARTITION BY run_id, label ORDER BY member) AS ch
    FROM full_
)
SELECT run_id, member, CAST(sum(cn) AS BIGINT) AS rows, avg(CASE WHEN cn > 0 THEN ch / cn END) AS score
FROM cum GROUP BY run_id, member
