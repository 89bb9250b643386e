-- loss weight 6, 1, 6 per labelled three-class row
SELECT DISTINCT t.id, t.y AS label, CASE WHEN t.y = 1 THEN 1.0 ELSE 6.0 END AS weight
FROM cls_targets t SEMI JOIN cls_features f ON f.id = t.id
WHERE t.y IN (0, 1, 2)
