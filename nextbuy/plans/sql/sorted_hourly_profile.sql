SELECT * FROM @hourly_counts ORDER BY hour
