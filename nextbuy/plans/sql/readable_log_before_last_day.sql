-- The readable log without the rows of its last date.
SELECT * FROM @readable_log
WHERE date < (SELECT max(date) FROM @readable_log)
