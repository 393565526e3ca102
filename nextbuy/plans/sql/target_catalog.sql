-- One row per target item with its largest non-null category, -1 when none.
SELECT item_id, coalesce(max(item_category), -1) AS item_category
FROM target_items
GROUP BY item_id
