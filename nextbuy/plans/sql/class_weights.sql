SELECT label_day, CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, label,
       CAST(count(*) OVER (PARTITION BY label_day) AS DOUBLE) / (2 * count(*) OVER (PARTITION BY label_day, label)) AS weight
FROM @final_training_rows
