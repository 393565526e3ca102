SELECT CAST(item_id AS VARCHAR) AS item_id, item_category FROM @target_catalog
