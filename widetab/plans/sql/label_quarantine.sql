-- rejected and repeated label rows of the three label tables
WITH r AS (
    SELECT id AS raw_id, CAST(trunc(id) AS BIGINT) AS id, CASE WHEN (isnan(y) OR CAST(y AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE y END AS y,
           count(*) AS copies
    FROM reg_targets GROUP BY ALL
), rr AS (
    SELECT 'reg_targets' AS source, id, copies,
           CASE WHEN raw_id <> floor(raw_id) THEN 'bad_id'
                WHEN id NOT IN (SELECT id FROM reg_features) THEN 'no_sample'
                WHEN y IS NULL THEN 'null_label' END AS reason
    FROM r
), c AS (SELECT id, y, count(*) AS copies FROM cls_targets GROUP BY ALL),
cr AS (
    SELECT 'cls_targets' AS source, id, copies,
           CASE WHEN id NOT IN (SELECT id FROM cls_features) THEN 'no_sample'
                WHEN y IS NULL THEN 'null_label' WHEN y NOT IN (0, 1, 2) THEN 'bad_label' END AS reason
    FROM c
), e AS (SELECT id, y, count(*) AS copies FROM ecg_targets GROUP BY ALL),
er AS (
    SELECT 'ecg_targets' AS source, id, copies,
           CASE WHEN id NOT IN (SELECT id FROM ecg_signals) THEN 'no_sample'
                WHEN y IS NULL THEN 'null_label' WHEN y NOT IN (0, 1, 2, 3) THEN 'bad_label' END AS reason
    FROM e
), a AS (SELECT * FROM rr UNION ALL SELECT * FROM cr UNION ALL SELECT * FROM er)
SELECT source, id, reason, CAST(copies AS BIGINT) AS copies FROM a WHERE reason IS NOT NULL
UNION ALL
SELECT source, id, 'repeated', CAST(copies AS BIGINT) FROM a WHERE copies > 1
