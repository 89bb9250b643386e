-- stored ranking re-ranked by |value|, NaN as NULL and last, ties by feature
WITH v AS (SELECT feature, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS value FROM feature_ranking)
SELECT feature, 'x' || CAST(feature AS VARCHAR) AS name, value,
       CAST(row_number() OVER (ORDER BY abs(value) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM v
