-- Readable rows under the category they were logged with.
SELECT user_id, item_id, behavior_type, item_category, CAST(t AS DATE) AS date
FROM (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                   THEN try_strptime(time, '%Y-%m-%d %H') END AS t
    FROM behavior_log
)
WHERE t IS NOT NULL
