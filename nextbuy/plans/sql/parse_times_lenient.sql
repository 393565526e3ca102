SELECT user_id, item_id, behavior_type, time FROM @readable_log
