-- The quota of negatives of each eligible window with the smallest seeded hashes.
SELECT r.* EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (
        PARTITION BY f.label_day
        ORDER BY md5(concat_ws(':', '42', 'negatives', CAST(f.label_day AS VARCHAR), CAST(f.user_id AS VARCHAR), CAST(f.item_id AS VARCHAR))), f.user_id, f.item_id
    ) AS rn
    FROM @training_features f WHERE f.label = 0
) r JOIN @final_quota q ON q.label_day = r.label_day
WHERE r.rn <= q.quota
