SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id, score FROM @stand_in_candidates c, @stand_in_trailing t WHERE c.score >= t.threshold
