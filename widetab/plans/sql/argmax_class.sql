-- argmax class of each distinct stored member probability vector (NULL when it holds NaN)
WITH d AS (
    SELECT run_id, member, split, id, any_value(probability) AS p
    FROM member_predictions GROUP BY run_id, member, split, id
)
SELECT run_id, member, split, id,
       CASE WHEN list_bool_or(list_transform(p, lambda x: (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan')))) THEN NULL
            ELSE CAST(list_position(p, list_max(p)) - 1 AS INTEGER) END AS y
FROM d
