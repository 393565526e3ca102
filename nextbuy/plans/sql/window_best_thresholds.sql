SELECT * FROM @stand_in_best
