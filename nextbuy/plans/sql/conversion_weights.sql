WITH c AS (
    SELECT behavior_type, count(*) AS event_cnt FROM @readable_log WHERE behavior_type IN (1, 2, 3, 4) GROUP BY 1
)
SELECT behavior_type, event_cnt,
       coalesce((SELECT event_cnt FROM c WHERE behavior_type = 4), 0) / event_cnt AS weight
FROM c
