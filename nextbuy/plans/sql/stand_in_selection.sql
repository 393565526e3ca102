-- Candidates reaching the trailing threshold or carted on the last day, items restricted to targets.
SELECT DISTINCT c.user_id, c.item_id
FROM @stand_in_candidates c, @stand_in_trailing t
WHERE (c.score >= t.threshold OR c.last_day_cart_cnt > 0)
  AND c.item_id IN (SELECT item_id FROM target_items)
