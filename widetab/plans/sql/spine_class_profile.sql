-- per canonical class and measurement: non-NULL count, mean, population variance
WITH s AS (
    SELECT upper(substr(trim(class), 1, 1)) || lower(substr(trim(class), 2)) AS class,
           pelvic_incidence, pelvic_tilt, lumbar_lordosis_angle, sacral_slope, pelvic_radius,
           degree_spondylolisthesis
    FROM spine_measurements
), l AS (
    FROM s UNPIVOT INCLUDE NULLS (value FOR measurement IN (pelvic_incidence, pelvic_tilt,
        lumbar_lordosis_angle, sacral_slope, pelvic_radius, degree_spondylolisthesis))
)
SELECT class, measurement, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, var_pop(value) AS variance
FROM l GROUP BY class, measurement
