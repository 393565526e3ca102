SELECT * FROM @final_quota
