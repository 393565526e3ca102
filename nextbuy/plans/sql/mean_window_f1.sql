SELECT avg(f1) AS f1, count(*) AS windows FROM @stand_in_best
