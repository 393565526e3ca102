SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, behavior_type, date,
       CASE WHEN date = b.hi AND behavior_type = 1 THEN 1 ELSE 0 END AS last_day_view,
       CASE WHEN date = b.hi AND behavior_type = 3 THEN 1 ELSE 0 END AS last_day_cart,
       CASE WHEN date = b.hi AND behavior_type = 4 THEN 1 ELSE 0 END AS last_day_buy
FROM @readable_log, (SELECT max(date) AS hi FROM @readable_log) b
WHERE date >= b.hi - 1 AND date <= b.hi
