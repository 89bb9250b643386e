-- training log by run configuration
WITH l AS (
    SELECT run_id, member, epoch, any_value(dev_score) AS s FROM epoch_scores
    GROUP BY run_id, member, epoch
), v AS (SELECT * FROM l WHERE s IS NOT NULL AND NOT (isnan(s) OR CAST(s AS VARCHAR) IN ('nan', '-nan'))),
b AS (SELECT run_id, member, max(s) AS s FROM v GROUP BY run_id, member HAVING max(s) > 0),
g AS (SELECT run_id, count(*) AS n, avg(s) AS mean_best, max(s) AS top_best FROM b GROUP BY run_id)
SELECT r.run_id, r.method, r.dropout1, r.dropout2, r.dropout3, r.learning_rate,
       CAST(r.members AS INTEGER) AS members_planned, CAST(coalesce(g.n, 0) AS BIGINT) AS members_scored,
       g.mean_best, g.top_best
FROM ensemble_runs r LEFT JOIN g USING (run_id)
