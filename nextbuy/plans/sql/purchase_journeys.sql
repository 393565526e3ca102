-- Per hour of purchase, the earliest view and cart after the pair's previous hour of purchase.
WITH b AS (
    SELECT user_id, item_id, time, lag(time) OVER (PARTITION BY user_id, item_id ORDER BY time) AS before
    FROM (SELECT DISTINCT user_id, item_id, time FROM @readable_log WHERE behavior_type = 4)
),
j AS (
    SELECT b.user_id, b.item_id, b.time AS bought_at,
           min(r.time) FILTER (WHERE r.behavior_type = 1) AS first_view_at,
           min(r.time) FILTER (WHERE r.behavior_type = 3) AS first_cart_at
    FROM b JOIN @readable_log r ON r.user_id = b.user_id AND r.item_id = b.item_id
         AND r.time <= b.time AND (b.before IS NULL OR r.time > b.before)
    GROUP BY ALL
)
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, bought_at, first_view_at, first_cart_at,
       date_diff('hour', first_view_at, first_cart_at) AS view_to_cart_hours,
       date_diff('hour', first_cart_at, bought_at) AS cart_to_buy_hours,
       date_diff('hour', first_view_at, bought_at) AS view_to_buy_hours
FROM j
