SELECT label_day, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time, item_category, weighted_score, last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt, cart_ratio, hours_to_pred, label FROM @final_training_rows
