SELECT * FROM @eligible_days
