-- Each level groups the log on its own and counts its distinct pairs anew.
WITH r AS (SELECT *, (user_id, item_id) AS pair FROM @dated_log),
l AS (
    SELECT 'day_category' AS level, date, item_category, pair, behavior_type FROM r
    UNION ALL SELECT 'day', date, NULL, pair, behavior_type FROM r
    UNION ALL SELECT 'category', NULL, item_category, pair, behavior_type FROM r
    UNION ALL SELECT 'all', NULL, NULL, pair, behavior_type FROM r
),
p AS (
    SELECT level, date, item_category, pair, bool_or(behavior_type = 1) AS v, bool_or(behavior_type = 2) AS f,
           bool_or(behavior_type = 3) AS c, bool_or(behavior_type = 4) AS b
    FROM l GROUP BY ALL
)
SELECT level, date, item_category, count(*) FILTER (WHERE v) AS view_pairs, count(*) FILTER (WHERE f) AS fav_pairs,
       count(*) FILTER (WHERE c) AS cart_pairs, count(*) FILTER (WHERE b) AS buy_pairs,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN CAST(count(*) FILTER (WHERE v AND b) AS DOUBLE) / count(*) FILTER (WHERE v) END AS buy_rate
FROM p GROUP BY ALL
