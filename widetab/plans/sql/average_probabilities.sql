-- per run and test id, mean probability over kept members and its class (lowest on ties)
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), d AS (
    SELECT run_id, member, id, any_value(probability) AS p FROM member_predictions
    WHERE split = 'test' GROUP BY run_id, member, id
), a AS (
    SELECT d.run_id, d.id, avg(p[1]) AS p0, avg(p[2]) AS p1, avg(p[3]) AS p2
    FROM d ANTI JOIN bad USING (run_id, member) GROUP BY d.run_id, d.id
)
SELECT run_id, id, p0, p1, p2,
       CAST(CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS INTEGER) AS y
FROM a
