-- Area under the curve of each input from the mean ranks of the rows with label 1.
WITH f AS (
    SELECT label_day, label, unnest(['view_cnt', 'fav_cnt', 'cart_cnt', 'buy_cnt', 'weighted_score', 'last_day_view_cnt',
               'last_day_cart_cnt', 'last_day_buy_cnt', 'cart_ratio', 'hours_to_pred']) AS feature,
           unnest([CAST(view_cnt AS DOUBLE), fav_cnt, cart_cnt, buy_cnt, weighted_score, last_day_view_cnt,
               last_day_cart_cnt, last_day_buy_cnt, cart_ratio, hours_to_pred]) AS value
    FROM @training_features WHERE label_day IN (SELECT label_day FROM @eligible_days)
),
r AS (
    SELECT *, rank() OVER (PARTITION BY label_day, feature ORDER BY value)
              + (count(*) OVER (PARTITION BY label_day, feature, value) - 1) / 2.0 AS place
    FROM f
)
SELECT label_day, feature,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0
            THEN (sum(place) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
FROM r GROUP BY ALL
