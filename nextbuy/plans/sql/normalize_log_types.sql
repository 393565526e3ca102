SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, CAST(behavior_type AS INTEGER) AS behavior_type, user_geohash, item_category, time FROM behavior_log
