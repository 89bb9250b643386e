-- labelled and to-predict sample counts per task, with the feature width
WITH rl AS (
    SELECT DISTINCT CAST(trunc(t.id) AS BIGINT) AS id FROM reg_targets t
    WHERE t.y IS NOT NULL AND NOT (isnan(t.y) OR CAST(t.y AS VARCHAR) IN ('nan', '-nan')) AND t.id = floor(t.id)
      AND CAST(trunc(t.id) AS BIGINT) IN (SELECT id FROM reg_features)
), rp AS (
    SELECT DISTINCT id FROM reg_features WHERE id NOT IN (SELECT CAST(trunc(id) AS BIGINT) FROM reg_targets)
), cl AS (
    SELECT DISTINCT id FROM cls_targets WHERE y IN (0, 1, 2) AND id IN (SELECT id FROM cls_features)
), cp AS (SELECT DISTINCT id FROM cls_features WHERE id NOT IN (SELECT id FROM cls_targets)),
el AS (SELECT DISTINCT id FROM ecg_targets WHERE y IN (0, 1, 2, 3) AND id IN (SELECT id FROM ecg_signals)),
ep AS (SELECT DISTINCT id FROM ecg_signals WHERE id NOT IN (SELECT id FROM ecg_targets)),
w AS (SELECT id, len(list_filter(signal, lambda x: x IS NOT NULL AND NOT (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan')))) AS n FROM ecg_signals)
SELECT 'regression' AS task, 'labelled' AS role, CAST(count(*) AS BIGINT) AS samples, 887 AS width FROM rl
UNION ALL SELECT 'regression', 'to_predict', count(*), 887 FROM rp
UNION ALL SELECT 'classification', 'labelled', count(*), 1000 FROM cl
UNION ALL SELECT 'classification', 'to_predict', count(*), 1000 FROM cp
UNION ALL SELECT 'rhythm', 'labelled', count(*), CAST(coalesce(max(w.n), 0) AS INTEGER) FROM el LEFT JOIN w USING (id)
UNION ALL SELECT 'rhythm', 'to_predict', count(*), CAST(coalesce(max(w.n), 0) AS INTEGER) FROM ep LEFT JOIN w USING (id)
