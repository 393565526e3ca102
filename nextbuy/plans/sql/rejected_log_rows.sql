SELECT user_id, item_id, behavior_type, user_geohash, item_category, time
FROM behavior_log
WHERE time IS NULL OR NOT regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
   OR try_strptime(time, '%Y-%m-%d %H') IS NULL
