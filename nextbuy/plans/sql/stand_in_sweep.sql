-- F1 of score >= k / 100 (k = 10 .. 94) per eligible window, score = s / (1 + s).
WITH f AS (
    SELECT label_day, label, weighted_score / (1 + weighted_score) AS score
    FROM @training_features WHERE label_day IN (SELECT label_day FROM @eligible_days)
),
g AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(10, 95) t(k)),
c AS (
    SELECT f.label_day, g.threshold,
           count(*) FILTER (WHERE f.score >= g.threshold AND f.label = 1) AS tp,
           count(*) FILTER (WHERE f.score >= g.threshold AND f.label = 0) AS fp,
           count(*) FILTER (WHERE f.score < g.threshold AND f.label = 1) AS fn
    FROM f, g GROUP BY ALL
)
SELECT label_day, threshold,
       CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
