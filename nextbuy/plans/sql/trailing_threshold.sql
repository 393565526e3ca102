SELECT * FROM @stand_in_trailing
