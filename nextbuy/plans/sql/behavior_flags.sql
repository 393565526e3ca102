SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, behavior_type, time,
       CASE WHEN behavior_type = 1 THEN 1 ELSE 0 END AS is_view, CASE WHEN behavior_type = 2 THEN 1 ELSE 0 END AS is_fav,
       CASE WHEN behavior_type = 3 THEN 1 ELSE 0 END AS is_cart, CASE WHEN behavior_type = 4 THEN 1 ELSE 0 END AS is_buy
FROM @readable_log
