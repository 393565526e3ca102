SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, behavior_type, time,
       CASE behavior_type WHEN 1 THEN CAST(20989 AS DOUBLE) / 1863827 WHEN 2 THEN CAST(20989 AS DOUBLE) / 32506
            WHEN 3 THEN CAST(20989 AS DOUBLE) / 53646 WHEN 4 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS weight
FROM @readable_log
