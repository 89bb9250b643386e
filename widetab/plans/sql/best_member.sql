-- per run, the member with the highest best-epoch score (lowest member on ties)
WITH l AS (
    SELECT run_id, member, epoch, any_value(dev_score) AS s FROM epoch_scores
    GROUP BY run_id, member, epoch
), v AS (SELECT * FROM l WHERE s IS NOT NULL AND NOT (isnan(s) OR CAST(s AS VARCHAR) IN ('nan', '-nan'))),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, member ORDER BY s DESC, epoch) AS rn FROM v),
b AS (SELECT run_id, member, epoch, s FROM r WHERE rn = 1 AND s > 0),
m AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY s DESC, member) AS rk,
             count(*) OVER (PARTITION BY run_id) AS n FROM b)
SELECT run_id, member, CAST(epoch AS INTEGER) AS epoch, s AS dev_score, CAST(n AS BIGINT) AS members_scored
FROM m WHERE rk = 1
