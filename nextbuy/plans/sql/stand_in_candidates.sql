-- Prediction candidates (positive weighted score, last-day view or cart) with score s / (1 + s).
SELECT *, weighted_score / (1 + weighted_score) AS score
FROM @prediction_features
WHERE weighted_score > 0 OR last_day_view_cnt > 0 OR last_day_cart_cnt > 0
