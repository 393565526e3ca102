-- Every date joined to the rows of its last fourteen days.
WITH r AS (SELECT * FROM @dated_log),
d AS (SELECT CAST(unnest(generate_series(min(date) + 13, max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM r),
c AS (
    SELECT d.date, item_category, item_id, count(*) FILTER (WHERE r.date > d.date - 7) AS week_cnt,
           count(*) FILTER (WHERE r.date <= d.date - 7) AS previous_cnt
    FROM d JOIN r ON r.date BETWEEN d.date - 13 AND d.date GROUP BY ALL
),
k AS (
    SELECT *, week_cnt - previous_cnt AS rise,
           row_number() OVER (PARTITION BY date, item_category ORDER BY week_cnt - previous_cnt DESC, week_cnt DESC, item_id) AS rank
    FROM c WHERE week_cnt > previous_cnt
)
SELECT date, item_category, rank, CAST(item_id AS VARCHAR) AS item_id, week_cnt, previous_cnt, rise FROM k WHERE rank <= 10
