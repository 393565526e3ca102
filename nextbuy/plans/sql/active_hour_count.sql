SELECT count(DISTINCT hour) AS hours FROM @hourly_counts
