-- Readable rows per hour of day.
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS count FROM @readable_log GROUP BY 1
