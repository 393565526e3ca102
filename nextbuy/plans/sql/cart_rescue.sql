SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id FROM @stand_in_candidates WHERE last_day_cart_cnt > 0
