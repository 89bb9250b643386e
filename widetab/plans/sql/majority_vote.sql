-- per run and test id, the class most kept members predict (lowest class on ties)
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), d AS (
    SELECT run_id, member, id, any_value(probability) AS p FROM member_predictions
    WHERE split = 'test' GROUP BY run_id, member, id
), k AS (
    SELECT d.run_id, d.id, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS c
    FROM d ANTI JOIN bad USING (run_id, member)
), v AS (
    SELECT run_id, id, count(*) FILTER (WHERE c = 0) AS v0, count(*) FILTER (WHERE c = 1) AS v1,
           count(*) FILTER (WHERE c = 2) AS v2, count(*) AS voters
    FROM k GROUP BY run_id, id
)
SELECT run_id, id,
       CAST(CASE WHEN v0 >= v1 AND v0 >= v2 THEN 0 WHEN v1 >= v2 THEN 1 ELSE 2 END AS INTEGER) AS y,
       CAST(greatest(v0, v1, v2) AS BIGINT) AS votes, CAST(voters AS BIGINT) AS voters
FROM v
