-- Carts without a purchase of their pair from their hour to the end of the second day after.
WITH r AS (SELECT * FROM @readable_log)
SELECT DISTINCT CAST(c.user_id AS VARCHAR) AS user_id, CAST(c.item_id AS VARCHAR) AS item_id, c.time AS cart_time,
       c.date + 2 > (SELECT max(date) FROM r) AS is_open
FROM r c
WHERE c.behavior_type = 3 AND NOT EXISTS (
    SELECT 1 FROM r b WHERE b.behavior_type = 4 AND b.user_id = c.user_id AND b.item_id = c.item_id
                        AND b.time >= c.time AND b.date <= c.date + 2)
