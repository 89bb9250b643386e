-- per validly labelled id, the members that held it out and how many of them contradict its label
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), d AS (
    SELECT run_id, member, id, any_value(probability) AS p FROM member_predictions
    WHERE split = 'dev' GROUP BY run_id, member, id
), k AS (
    SELECT d.*, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS c FROM d ANTI JOIN bad USING (run_id, member)
), t AS (SELECT id, any_value(y) AS label FROM cls_targets WHERE y IN (0, 1, 2) GROUP BY id)
SELECT id, label, count(*) AS held_out, count(*) FILTER (WHERE c <> label) AS contradicted,
       CAST(CASE WHEN count(*) FILTER (WHERE c = 0) >= greatest(count(*) FILTER (WHERE c = 1), count(*) FILTER (WHERE c = 2)) THEN 0
                 WHEN count(*) FILTER (WHERE c = 1) >= count(*) FILTER (WHERE c = 2) THEN 1 ELSE 2 END AS INTEGER) AS favoured,
       avg(p[label + 1]) AS label_probability
FROM k JOIN t USING (id)
GROUP BY id, label
