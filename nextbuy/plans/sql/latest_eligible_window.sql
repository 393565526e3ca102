SELECT max(label_day) AS label_day FROM @eligible_days
