-- A visit starts in an hour with rows whose hour before has none; each row belongs to the latest start.
WITH r AS (SELECT * FROM @readable_log),
s AS (
    SELECT DISTINCT user_id, time FROM r a
    WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.user_id = a.user_id AND b.time = a.time - INTERVAL 1 HOUR)
)
SELECT CAST(r.user_id AS VARCHAR) AS user_id, s.time AS visit_start, max(r.time) AS visit_end, count(*) AS action_cnt,
       count(DISTINCT item_id) AS item_cnt, count(*) FILTER (WHERE behavior_type = 3) AS cart_cnt,
       count(*) FILTER (WHERE behavior_type = 4) AS buy_cnt
FROM r ASOF JOIN s ON r.user_id = s.user_id AND r.time >= s.time
GROUP BY r.user_id, s.time
