-- Variant run with the stand-in score: eligible windows starting on or after
-- max(min_date, 2014-12-01), thresholds on the grid 0.10 .. 0.90 by 0.05, the mean of the
-- last three, and candidates with a positive weighted score.
WITH f AS (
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
),
s AS (
    SELECT label_day, threshold,
           CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM c
),
m AS (SELECT label_day, max(f1) AS best FROM s GROUP BY label_day),
b AS (
    SELECT m.label_day,
           CASE WHEN m.best > 0 THEN min(s.threshold) FILTER (WHERE s.f1 = m.best) ELSE 0.5 END AS threshold
    FROM m JOIN s ON s.label_day = m.label_day
    GROUP BY m.label_day, m.best
),
t AS (SELECT avg(threshold) AS threshold FROM (SELECT threshold FROM b ORDER BY label_day DESC LIMIT 3)),
p AS (SELECT *, weighted_score / (1 + weighted_score) AS score FROM @prediction_features WHERE weighted_score > 0)
SELECT DISTINCT CAST(p.user_id AS VARCHAR) AS user_id, CAST(p.item_id AS VARCHAR) AS item_id
FROM p, t
WHERE (p.score >= t.threshold OR p.last_day_cart_cnt > 0)
  AND p.item_id IN (SELECT item_id FROM target_items)
