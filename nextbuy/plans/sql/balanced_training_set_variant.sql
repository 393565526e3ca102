SELECT label_day, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time, item_category, weighted_score, last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt, cart_ratio, hours_to_pred, label FROM (
    SELECT f.* FROM @variant_training_features f
    WHERE f.label = 1 AND f.label_day IN (SELECT label_day FROM @eligible_days)
    UNION ALL
    SELECT r.* EXCLUDE (rn) FROM (
        SELECT f.*, row_number() OVER (
            PARTITION BY f.label_day
            ORDER BY md5(concat_ws(':', '42', 'negatives', CAST(f.label_day AS VARCHAR), CAST(f.user_id AS VARCHAR), CAST(f.item_id AS VARCHAR))), f.user_id, f.item_id
        ) AS rn
        FROM @variant_training_features f WHERE f.label = 0
    ) r JOIN @variant_quota q ON q.label_day = r.label_day
    WHERE r.rn <= q.quota
)
