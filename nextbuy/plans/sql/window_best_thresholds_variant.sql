WITH s AS (WITH f AS (
    SELECT label_day, label, weighted_score / (1 + weighted_score) AS score
    FROM @variant_training_features WHERE label_day IN (SELECT label_day FROM @eligible_days)
),
g AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(10, 91, 5) t(k)),
c AS (
    SELECT f.label_day, g.threshold,
           count(*) FILTER (WHERE f.score >= g.threshold AND f.label = 1) AS tp,
           count(*) FILTER (WHERE f.score >= g.threshold AND f.label = 0) AS fp,
           count(*) FILTER (WHERE f.score < g.threshold AND f.label = 1) AS fn
    FROM f, g GROUP BY ALL
)
SELECT label_day, threshold,
       CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c),
m AS (SELECT label_day, max(f1) AS best FROM s GROUP BY label_day)
SELECT m.label_day,
       CASE WHEN m.best > 0 THEN min(s.threshold) FILTER (WHERE s.f1 = m.best) ELSE 0.5 END AS threshold,
       CASE WHEN m.best > 0 THEN m.best ELSE 0.0 END AS f1
FROM m JOIN s ON s.label_day = m.label_day
GROUP BY m.label_day, m.best
