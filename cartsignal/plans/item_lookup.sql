-- Distinct (item, brand, category) combinations with their event counts.
SELECT item_id, brand, category, COUNT(*) AS n_events
FROM shop_actions
GROUP BY item_id, brand, category
