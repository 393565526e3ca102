-- Negatives kept per eligible window: min(neg, floor(pos * r)), r = 3 / 2 / 1.5.
SELECT label_day, pos_cnt, neg_cnt,
       CAST(least(neg_cnt, floor(pos_cnt * CASE WHEN pos_cnt < 100 THEN 3.0 WHEN pos_cnt < 500 THEN 2.0 ELSE 1.5 END)) AS BIGINT) AS quota
FROM @eligible_days
