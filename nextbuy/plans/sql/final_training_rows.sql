-- All positives of the eligible windows plus their sampled negatives.
SELECT f.* FROM @training_features f WHERE f.label = 1 AND f.label_day IN (SELECT label_day FROM @eligible_days)
UNION ALL
SELECT * FROM @final_sampled_negatives
