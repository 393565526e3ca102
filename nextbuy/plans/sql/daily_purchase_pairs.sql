SELECT DISTINCT date, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id FROM @readable_log WHERE behavior_type = 4
