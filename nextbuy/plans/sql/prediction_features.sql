-- Unlabelled features for the day after the log ends, from its last two days.
WITH b AS (SELECT max(date) AS hi FROM @readable_log),
w AS (
    SELECT CAST(b.hi + 1 AS DATE) AS label_day, p.user_id, p.item_id,
           count(*) FILTER (WHERE p.behavior_type = 1) AS view_cnt,
           count(*) FILTER (WHERE p.behavior_type = 2) AS fav_cnt,
           count(*) FILTER (WHERE p.behavior_type = 3) AS cart_cnt,
           count(*) FILTER (WHERE p.behavior_type = 4) AS buy_cnt,
           max(p.time) AS last_time,
           count(*) FILTER (WHERE p.behavior_type = 1 AND p.date = b.hi) AS last_day_view_cnt,
           count(*) FILTER (WHERE p.behavior_type = 3 AND p.date = b.hi) AS last_day_cart_cnt,
           count(*) FILTER (WHERE p.behavior_type = 4 AND p.date = b.hi) AS last_day_buy_cnt
    FROM b JOIN @readable_log p ON p.date >= b.hi - 1 AND p.date <= b.hi
    GROUP BY ALL
)
SELECT w.label_day, w.user_id, w.item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time,
       coalesce(c.item_category, -1) AS item_category,
       view_cnt * (CAST(20989 AS DOUBLE) / 1863827) + fav_cnt * (CAST(20989 AS DOUBLE) / 32506)
           + cart_cnt * (CAST(20989 AS DOUBLE) / 53646) + buy_cnt * CAST(1 AS DOUBLE) AS weighted_score,
       last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt,
       cart_cnt / (view_cnt + CAST(1 AS DOUBLE)) AS cart_ratio,
       (epoch(CAST(w.label_day AS TIMESTAMP)) - epoch(last_time)) / 3600.0 AS hours_to_pred
FROM w LEFT JOIN @target_catalog c ON w.item_id = c.item_id
