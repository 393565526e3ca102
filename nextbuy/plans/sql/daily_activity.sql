-- Per date and pair: counts by code, other codes, weighted sum and latest time.
SELECT date, user_id, item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, other_cnt,
       view_cnt * (CAST(20989 AS DOUBLE) / 1863827) + fav_cnt * (CAST(20989 AS DOUBLE) / 32506)
           + cart_cnt * (CAST(20989 AS DOUBLE) / 53646) + buy_cnt * CAST(1 AS DOUBLE) AS weighted_score,
       last_time
FROM (
    SELECT date, user_id, item_id,
           count(*) FILTER (WHERE behavior_type = 1) AS view_cnt,
           count(*) FILTER (WHERE behavior_type = 2) AS fav_cnt,
           count(*) FILTER (WHERE behavior_type = 3) AS cart_cnt,
           count(*) FILTER (WHERE behavior_type = 4) AS buy_cnt,
           count(*) FILTER (WHERE behavior_type NOT IN (1, 2, 3, 4)) AS other_cnt,
           max(time) AS last_time
    FROM @readable_log GROUP BY date, user_id, item_id
)
