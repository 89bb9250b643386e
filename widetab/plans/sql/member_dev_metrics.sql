-- per kept member: class recalls, macro recall, balanced accuracy, micro-F1 on its dev rows
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), lab AS (SELECT DISTINCT id, y FROM cls_targets WHERE y IN (0, 1, 2)),
d AS (
    SELECT m.run_id, m.member, lab.y AS label,
           CAST(list_position(m.probability, list_max(m.probability)) - 1 AS INTEGER) AS pred
    FROM member_predictions m JOIN lab USING (id) ANTI JOIN bad USING (run_id, member)
    WHERE m.split = 'dev'
), c AS (
    SELECT run_id, member, label, count(*) AS n, count(*) FILTER (WHERE label = pred) AS hit
    FROM d GROUP BY run_id, member, label
), g AS (
    SELECT run_id, member, sum(n) AS rows,
           coalesce(sum(CASE WHEN label = 0 THEN hit / (n + 1e-7) END), 0) AS recall_0,
           coalesce(sum(CASE WHEN label = 1 THEN hit / (n + 1e-7) END), 0) AS recall_1,
           coalesce(sum(CASE WHEN label = 2 THEN hit / (n + 1e-7) END), 0) AS recall_2,
           avg(hit / n) AS balanced_accuracy, sum(hit) / sum(n) AS micro_f1
    FROM c GROUP BY run_id, member
)
SELECT run_id, member, CAST(rows AS BIGINT) AS rows, recall_0, recall_1, recall_2,
       (recall_0 + recall_1 + recall_2) / 3 AS macro_recall, balanced_accuracy, micro_f1
FROM g
