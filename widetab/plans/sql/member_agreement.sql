-- per run and kept member, how often it agrees with the vote; per run, how often all members agree
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), d AS (
    SELECT run_id, member, id, any_value(probability) AS p FROM member_predictions
    WHERE split = 'test' GROUP BY run_id, member, id
), k AS (
    SELECT d.*, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS c FROM d ANTI JOIN bad USING (run_id, member)
), v AS (
    SELECT run_id, id, CAST(count(DISTINCT c) = 1 AS INTEGER) AS same,
           arg_max(c, n * 10 - c) AS vote
    FROM (SELECT run_id, id, c, count(*) AS n FROM k GROUP BY run_id, id, c) GROUP BY run_id, id
), u AS (SELECT run_id, avg(same) AS unanimous FROM v GROUP BY run_id)
SELECT k.run_id, member, count(*) AS samples, avg(CAST(c = vote AS INTEGER)) AS vote_agreement, any_value(unanimous) AS unanimous
FROM k JOIN v USING (run_id, id) JOIN u ON u.run_id = k.run_id
GROUP BY k.run_id, member
