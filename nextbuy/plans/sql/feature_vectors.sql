SELECT label_day, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, label,
       [CAST(view_cnt AS DOUBLE), CAST(fav_cnt AS DOUBLE), CAST(cart_cnt AS DOUBLE), CAST(buy_cnt AS DOUBLE), weighted_score,
        CAST(last_day_view_cnt AS DOUBLE), CAST(last_day_cart_cnt AS DOUBLE), CAST(last_day_buy_cnt AS DOUBLE), cart_ratio, hours_to_pred] AS features
FROM @training_features
