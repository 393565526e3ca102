-- Mean best threshold of the three latest eligible windows.
SELECT avg(threshold) AS threshold, count(*) AS windows
FROM (SELECT threshold FROM @stand_in_best ORDER BY label_day DESC LIMIT 3)
