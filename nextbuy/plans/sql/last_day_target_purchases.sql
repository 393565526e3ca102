-- Distinct target pairs bought on the last date of the readable log.
SELECT DISTINCT user_id, item_id
FROM @readable_log
WHERE behavior_type = 4
  AND date = (SELECT max(date) FROM @readable_log)
  AND item_id IN (SELECT item_id FROM target_items)
