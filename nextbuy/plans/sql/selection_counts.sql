SELECT count(*) FILTER (WHERE c.score >= t.threshold) AS model_cnt,
       count(*) FILTER (WHERE c.last_day_cart_cnt > 0) AS rescue_cnt,
       (SELECT count(*) FROM @stand_in_selection) AS final_cnt
FROM @stand_in_candidates c, @stand_in_trailing t
