-- Labelled features of every (label day, user, item) for label days min_date + 2 .. max_date:
-- each label day joined with the log rows of its two-day window.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM @readable_log),
days AS (
    SELECT CAST(lo + CAST(2 + k AS INTEGER) AS DATE) AS label_day
    FROM b, range(0, greatest(hi - lo - 1, 0)) t(k)
),
w AS (
    SELECT d.label_day, p.user_id, p.item_id,
           count(*) FILTER (WHERE p.behavior_type = 1) AS view_cnt,
           count(*) FILTER (WHERE p.behavior_type = 2) AS fav_cnt,
           count(*) FILTER (WHERE p.behavior_type = 3) AS cart_cnt,
           count(*) FILTER (WHERE p.behavior_type = 4) AS buy_cnt,
           max(p.time) AS last_time,
           count(*) FILTER (WHERE p.behavior_type = 1 AND p.date = d.label_day - 1) AS last_day_view_cnt,
           count(*) FILTER (WHERE p.behavior_type = 3 AND p.date = d.label_day - 1) AS last_day_cart_cnt,
           count(*) FILTER (WHERE p.behavior_type = 4 AND p.date = d.label_day - 1) AS last_day_buy_cnt
    FROM days d
    JOIN @readable_log p ON p.date >= d.label_day - 2 AND p.date <= d.label_day - 1
    GROUP BY d.label_day, p.user_id, p.item_id
),
buys AS (SELECT DISTINCT date, user_id, item_id FROM @readable_log WHERE behavior_type = 4)
SELECT w.label_day, w.user_id, w.item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time,
       coalesce(c.item_category, -1) AS item_category,
       view_cnt * (CAST(20989 AS DOUBLE) / 1863827) + fav_cnt * (CAST(20989 AS DOUBLE) / 32506)
           + cart_cnt * (CAST(20989 AS DOUBLE) / 53646) + buy_cnt * CAST(1 AS DOUBLE) AS weighted_score,
       last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt,
       cart_cnt / (view_cnt + CAST(1 AS DOUBLE)) AS cart_ratio,
       (epoch(CAST(w.label_day AS TIMESTAMP)) - epoch(last_time)) / 3600.0 AS hours_to_pred,
       CASE WHEN x.user_id IS NULL THEN 0 ELSE 1 END AS label
FROM w
LEFT JOIN @target_catalog c ON w.item_id = c.item_id
LEFT JOIN buys x ON x.date = w.label_day AND x.user_id = w.user_id AND x.item_id = w.item_id
