-- per kept member: mean clipped log loss of the true class, plain and weighted 6/1/6
WITH bad AS (
    SELECT DISTINCT run_id, member FROM member_predictions
    WHERE list_bool_or(list_transform(probability, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))))
), lab AS (SELECT DISTINCT id, y FROM cls_targets WHERE y IN (0, 1, 2)),
d AS (
    SELECT m.run_id, m.member, lab.y AS label,
           -ln(least(greatest(m.probability[lab.y + 1], 1e-7), 1 - 1e-7)) AS loss
    FROM member_predictions m JOIN lab USING (id) ANTI JOIN bad USING (run_id, member)
    WHERE m.split = 'dev'
)
SELECT run_id, member, CAST(count(*) AS BIGINT) AS rows, avg(loss) AS cross_entropy,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 6.0 END * loss) AS weighted_cross_entropy
FROM d GROUP BY run_id, member
