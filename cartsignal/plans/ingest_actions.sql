-- The event log with its event date; every row kept.
SELECT user_id, item_id, ts, module_id, action, category, brand, CAST(ts AS DATE) AS date
FROM shop_actions
