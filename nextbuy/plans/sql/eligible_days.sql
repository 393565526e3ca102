-- Label days with at least five positive feature rows, with both class counts.
SELECT label_day, count(*) FILTER (WHERE label = 1) AS pos_cnt, count(*) FILTER (WHERE label = 0) AS neg_cnt
FROM @training_features
GROUP BY label_day
HAVING count(*) FILTER (WHERE label = 1) >= 5
