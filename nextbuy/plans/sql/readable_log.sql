-- Log rows whose time is a valid 'yyyy-MM-dd HH', with the parsed hour and its date.
SELECT user_id, item_id, behavior_type, t AS time, CAST(t AS DATE) AS date
FROM (
    SELECT user_id, item_id, behavior_type,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                THEN try_strptime(time, '%Y-%m-%d %H') END AS t
    FROM behavior_log
)
WHERE t IS NOT NULL
