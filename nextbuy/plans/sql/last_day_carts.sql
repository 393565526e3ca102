-- Distinct target pairs carted on the last date of the clean log.
SELECT DISTINCT p.user_id, p.item_id
FROM @readable_log p
WHERE p.behavior_type = 3
  AND p.date = (SELECT max(date) FROM @readable_log)
  AND p.item_id IN (SELECT item_id FROM target_items)
