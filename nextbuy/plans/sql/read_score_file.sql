SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM score_file
