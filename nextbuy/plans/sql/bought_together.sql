-- Every pair of items joined through their common buyers.
WITH b AS (SELECT DISTINCT user_id, item_id FROM @readable_log WHERE behavior_type = 4),
n AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
c AS (
    SELECT x.item_id, y.item_id AS other, count(*) AS common_cnt
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id
    WHERE y.item_id IN (SELECT item_id FROM target_items) GROUP BY ALL
),
k AS (
    SELECT c.*, m.buyers AS buyer_cnt, row_number() OVER (PARTITION BY c.item_id ORDER BY common_cnt DESC, o.buyers, other) AS rank
    FROM c JOIN n m ON m.item_id = c.item_id JOIN n o ON o.item_id = other
)
SELECT CAST(item_id AS VARCHAR) AS item_id, CAST(rank AS INT) AS rank, CAST(other AS VARCHAR) AS other_item_id, common_cnt, buyer_cnt
FROM k WHERE rank <= 10
