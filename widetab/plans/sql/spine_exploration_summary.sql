-- histograms (column_x = column_y) and 2-D bin counts of every spine column pair, by group
WITH s AS (
    SELECT CASE WHEN lower(trim(class)) = 'normal' THEN 'normal' ELSE 'abnormal' END AS grp, *
    FROM spine_measurements
), rg AS (
    SELECT min(pelvic_incidence) a0, max(pelvic_incidence) b0, min(pelvic_tilt) a1, max(pelvic_tilt) b1,
           min(lumbar_lordosis_angle) a2, max(lumbar_lordosis_angle) b2, min(sacral_slope) a3, max(sacral_slope) b3,
           min(pelvic_radius) a4, max(pelvic_radius) b4, min(degree_spondylolisthesis) a5,
           max(degree_spondylolisthesis) b5
    FROM s
), b AS (
    SELECT grp,
      CASE WHEN b0 = a0 THEN 0 ELSE least(floor((pelvic_incidence - a0) / ((b0 - a0) / 10.0)), 9) END AS v0,
      CASE WHEN b1 = a1 THEN 0 ELSE least(floor((pelvic_tilt - a1) / ((b1 - a1) / 10.0)), 9) END AS v1,
      CASE WHEN b2 = a2 THEN 0 ELSE least(floor((lumbar_lordosis_angle - a2) / ((b2 - a2) / 10.0)), 9) END AS v2,
      CASE WHEN b3 = a3 THEN 0 ELSE least(floor((sacral_slope - a3) / ((b3 - a3) / 10.0)), 9) END AS v3,
      CASE WHEN b4 = a4 THEN 0 ELSE least(floor((pelvic_radius - a4) / ((b4 - a4) / 10.0)), 9) END AS v4,
      CASE WHEN b5 = a5 THEN 0 ELSE least(floor((degree_spondylolisthesis - a5) / ((b5 - a5) / 10.0)), 9) END AS v5,
      pelvic_incidence IS NOT NULL AS p0, pelvic_tilt IS NOT NULL AS p1, lumbar_lordosis_angle IS NOT NULL AS p2,
      sacral_slope IS NOT NULL AS p3, pelvic_radius IS NOT NULL AS p4, degree_spondylolisthesis IS NOT NULL AS p5
    FROM s, rg
), cols AS (
    SELECT * FROM (VALUES (0, 'pelvic_incidence'), (1, 'pelvic_tilt'), (2, 'lumbar_lordosis_angle'),
                          (3, 'sacral_slope'), (4, 'pelvic_radius'), (5, 'degree_spondylolisthesis')) t(k, name)
), cells AS (
    SELECT cx.name AS column_x, cy.name AS column_y,
           [v0, v1, v2, v3, v4, v5][cx.k + 1] AS bin_x, [v0, v1, v2, v3, v4, v5][cy.k + 1] AS bin_y,
           [p0, p1, p2, p3, p4, p5][cx.k + 1] AS px, [p0, p1, p2, p3, p4, p5][cy.k + 1] AS py, grp
    FROM b, cols cx, cols cy
)
SELECT column_x, column_y, CAST(bin_x AS INTEGER) AS bin_x, CAST(bin_y AS INTEGER) AS bin_y, grp AS "group",
       CAST(count(*) AS BIGINT) AS rows
FROM cells WHERE px AND py GROUP BY ALL
