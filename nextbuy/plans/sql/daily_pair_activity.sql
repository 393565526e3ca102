SELECT date, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, other_cnt, weighted_score, last_time FROM @daily_activity
