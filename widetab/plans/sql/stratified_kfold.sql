-- per class, labelled recordings in id order cut into 3 consecutive folds, larger first
WITH lab AS (
    SELECT DISTINCT t.id, t.y AS label FROM ecg_targets t SEMI JOIN ecg_signals s ON s.id = t.id
    WHERE t.y IN (0, 1, 2, 3)
), p AS (
    SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY id) - 1 AS pos,
           count(*) OVER (PARTITION BY label) AS n FROM lab
), q AS (SELECT *, n // 3 AS qq, n % 3 AS rr FROM p)
SELECT id, label,
       CAST(CASE WHEN pos < rr * (qq + 1) THEN pos // (qq + 1)
                 ELSE rr + (pos - rr * (qq + 1)) // greatest(qq, 1) END AS INTEGER) AS fold
FROM q
