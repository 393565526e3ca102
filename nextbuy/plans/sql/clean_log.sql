-- Readable rows with the target category of their item.
SELECT p.user_id, p.item_id, p.behavior_type, p.time, p.date,
       coalesce(c.item_category, -1) AS item_category
FROM @readable_log p
LEFT JOIN @target_catalog c ON p.item_id = c.item_id
