SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, behavior_type, time, date, item_category, CAST(b.hi + 1 AS DATE) AS label_day
FROM @clean_log, (SELECT max(date) AS hi FROM @readable_log) b
WHERE date >= b.hi - 1 AND date <= b.hi
