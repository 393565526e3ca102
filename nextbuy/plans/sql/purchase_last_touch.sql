-- Every purchase row joined to all earlier touches of its pair, of which the latest, then highest, stays.
WITH p AS (SELECT row_number() OVER () AS n, * FROM @readable_log WHERE behavior_type = 4),
t AS (SELECT DISTINCT user_id, item_id, behavior_type, time FROM @readable_log WHERE behavior_type IN (1, 2, 3))
SELECT CAST(p.user_id AS VARCHAR) AS user_id, CAST(p.item_id AS VARCHAR) AS item_id, p.time AS purchase_time,
       t.behavior_type AS touch_type, t.time AS touch_time, date_diff('hour', t.time, p.time) AS hours_before
FROM p LEFT JOIN t ON p.user_id = t.user_id AND p.item_id = t.item_id AND t.time <= p.time
QUALIFY row_number() OVER (PARTITION BY n ORDER BY t.time DESC, t.behavior_type DESC) = 1
