SELECT CAST(l.user_id AS VARCHAR) AS user_id, CAST(l.item_id AS VARCHAR) AS item_id, l.behavior_type,
       coalesce(c.item_category, -1) AS item_category
FROM behavior_log l LEFT JOIN @target_catalog c ON l.item_id = c.item_id
