-- Every window length, label day and threshold on its own, from the rows of the window.
WITH r AS (SELECT * FROM @readable_log),
w AS (SELECT CAST(k AS INTEGER) AS window_days FROM range(1, 8) t(k)),
b AS (
    SELECT DISTINCT date AS label_day, user_id, item_id FROM r
    WHERE behavior_type = 4 AND date >= (SELECT min(date) + 7 FROM r)
),
l AS (SELECT label_day, count(*) AS bought_cnt FROM b GROUP BY label_day),
c AS (
    SELECT window_days, label_day, user_id, item_id,
           count(*) FILTER (WHERE behavior_type = 1) * (CAST(20989 AS DOUBLE) / 1863827)
           + count(*) FILTER (WHERE behavior_type = 2) * (CAST(20989 AS DOUBLE) / 32506)
           + count(*) FILTER (WHERE behavior_type = 3) * (CAST(20989 AS DOUBLE) / 53646)
           + count(*) FILTER (WHERE behavior_type = 4) * CAST(1 AS DOUBLE) AS s
    FROM w, l JOIN r ON r.date BETWEEN label_day - window_days AND label_day - 1
    GROUP BY ALL
),
m AS (
    SELECT c.*, b.user_id IS NOT NULL AS bought FROM c LEFT JOIN b
    ON c.label_day = b.label_day AND c.user_id = b.user_id AND c.item_id = b.item_id
),
f AS (
    SELECT window_days, label_day, k, bought_cnt, count(*) FILTER (WHERE s / (1 + s) >= CAST(k AS DOUBLE) / 100) AS picked,
           count(*) FILTER (WHERE bought AND s / (1 + s) >= CAST(k AS DOUBLE) / 100) AS hit
    FROM m JOIN l USING (label_day), range(10, 95) t(k) GROUP BY ALL
),
best AS (SELECT window_days, label_day, max(2.0 * hit / (picked + bought_cnt)) AS f1 FROM f GROUP BY ALL),
n AS (SELECT window_days, count(*) AS candidate_cnt, count(*) FILTER (WHERE bought) AS reachable_cnt FROM m GROUP BY ALL)
SELECT w.window_days, coalesce(candidate_cnt, 0) AS candidate_cnt, (SELECT count(*) FROM b) AS bought_cnt,
       coalesce(reachable_cnt, 0) AS reachable_cnt,
       CASE WHEN (SELECT count(*) FROM b) > 0 THEN CAST(coalesce(reachable_cnt, 0) AS DOUBLE) / (SELECT count(*) FROM b) END AS reach,
       (SELECT sum(f1) FROM best WHERE best.window_days = w.window_days) / nullif((SELECT count(*) FROM l), 0) AS mean_f1
FROM w LEFT JOIN n USING (window_days)
