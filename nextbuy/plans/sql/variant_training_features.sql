-- Training features of windows starting on or after max(min_date, 2014-12-01).
SELECT f.* FROM @training_features f, (SELECT min(date) AS lo FROM @readable_log) b
WHERE f.label_day >= greatest(b.lo, DATE '2014-12-01') + 2
