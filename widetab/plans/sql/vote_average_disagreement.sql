-- per run: samples, vote/average disagreements and class counts of each
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), d AS (
    SELECT run_id, member, id, any_value(probability) AS p FROM member_predictions
    WHERE split = 'test' GROUP BY run_id, member, id
), k AS (
    SELECT d.run_id, d.id, p, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS c
    FROM d ANTI JOIN bad USING (run_id, member)
), g AS (
    SELECT run_id, id, count(*) FILTER (WHERE c = 0) AS v0, count(*) FILTER (WHERE c = 1) AS v1,
           count(*) FILTER (WHERE c = 2) AS v2, avg(p[1]) AS p0, avg(p[2]) AS p1, avg(p[3]) AS p2
    FROM k GROUP BY run_id, id
), c AS (
    SELECT run_id,
           CASE WHEN v0 >= v1 AND v0 >= v2 THEN 0 WHEN v1 >= v2 THEN 1 ELSE 2 END AS vy,
           CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS ay
    FROM g
)
SELECT run_id, CAST(count(*) AS BIGINT) AS samples, CAST(count(*) FILTER (WHERE vy <> ay) AS BIGINT) AS disagree,
       CAST(count(*) FILTER (WHERE vy = 0) AS BIGINT) AS vote_0, CAST(count(*) FILTER (WHERE vy = 1) AS BIGINT) AS vote_1,
       CAST(count(*) FILTER (WHERE vy = 2) AS BIGINT) AS vote_2, CAST(count(*) FILTER (WHERE ay = 0) AS BIGINT) AS avg_0,
       CAST(count(*) FILTER (WHERE ay = 1) AS BIGINT) AS avg_1, CAST(count(*) FILTER (WHERE ay = 2) AS BIGINT) AS avg_2
FROM c GROUP BY run_id
