-- Negatives kept per eligible window: min(neg, floor(pos * r)), r = 5 / 3 / 2.
SELECT label_day, pos_cnt, neg_cnt,
       CAST(least(neg_cnt, floor(pos_cnt * CASE WHEN pos_cnt < 100 THEN 5.0 WHEN pos_cnt < 500 THEN 3.0 ELSE 2.0 END)) AS BIGINT) AS quota
FROM @eligible_days
