SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id FROM @stand_in_candidates
WHERE (score >= 0.5 OR last_day_cart_cnt > 0) AND item_id IN (SELECT item_id FROM target_items)
