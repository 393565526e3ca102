SELECT count(s) AS count, avg(s) AS mean, CASE WHEN count(s) >= 2 THEN stddev_samp(s) END AS std, min(s) AS min,
       quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.7) AS p70, quantile_cont(s, 0.8) AS p80,
       quantile_cont(s, 0.9) AS p90, quantile_cont(s, 0.95) AS p95, quantile_cont(s, 0.99) AS p99, max(s) AS max
FROM (SELECT score AS s FROM @stand_in_candidates)
