-- The stand-in recommendation made without the log's last day, scored against the target
-- pairs actually bought on that day.
WITH picks AS (SELECT user_id, item_id FROM @stand_in_selection{readable_log=readable_log_before_last_day}),
bought AS (SELECT user_id, item_id FROM @last_day_target_purchases),
c AS (
    SELECT (SELECT count(*) FROM picks) AS picked,
           (SELECT count(*) FROM bought) AS bought,
           (SELECT count(*) FROM picks JOIN bought USING (user_id, item_id)) AS hits
)
SELECT (SELECT max(date) FROM @readable_log) AS label_day, picked, bought, hits,
       CASE WHEN picked > 0 THEN CAST(hits AS DOUBLE) / picked END AS precision,
       CASE WHEN bought > 0 THEN CAST(hits AS DOUBLE) / bought END AS recall,
       CASE WHEN picked + bought > 0 THEN CAST(2 * hits AS DOUBLE) / (picked + bought) ELSE 0.0 END AS f1
FROM c
