SELECT * FROM @stand_in_sweep
