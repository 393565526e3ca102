-- Per eligible window: the lowest threshold of highest F1; (0.5, 0.0) when every F1 is 0.
WITH m AS (SELECT label_day, max(f1) AS best FROM @stand_in_sweep GROUP BY label_day)
SELECT m.label_day,
       CASE WHEN m.best > 0 THEN min(s.threshold) FILTER (WHERE s.f1 = m.best) ELSE 0.5 END AS threshold,
       CASE WHEN m.best > 0 THEN m.best ELSE 0.0 END AS f1
FROM m JOIN @stand_in_sweep s ON s.label_day = m.label_day
GROUP BY m.label_day, m.best
