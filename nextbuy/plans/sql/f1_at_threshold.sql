SELECT label_day, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (
    SELECT label_day,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
    FROM (SELECT label_day, label, weighted_score / (1 + weighted_score) AS score FROM @training_features)
    WHERE label_day IN (SELECT label_day FROM @eligible_days)
    GROUP BY label_day
)
