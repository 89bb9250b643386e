-- per run and member, the earliest epoch with the highest non-NULL dev score, when above 0
WITH l AS (
    SELECT run_id, member, epoch, any_value(dev_score) AS s FROM epoch_scores
    GROUP BY run_id, member, epoch
), v AS (SELECT * FROM l WHERE s IS NOT NULL AND NOT (isnan(s) OR CAST(s AS VARCHAR) IN ('nan', '-nan'))),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, member ORDER BY s DESC, epoch) AS rn FROM v)
SELECT run_id, member, CAST(epoch AS INTEGER) AS epoch, s AS dev_score FROM r WHERE rn = 1 AND s > 0
