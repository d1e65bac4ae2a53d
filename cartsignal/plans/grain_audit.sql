-- Rows against distinct key values and repeated keys per table.
SELECT 'shop_users' AS table_name, COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*) AS distinct_keys, COUNT(CASE WHEN n > 1 THEN 1 END) AS repeated_keys FROM (SELECT user_id, COUNT(*) AS n FROM shop_users GROUP BY user_id)
UNION ALL
SELECT 'shop_products' AS table_name, COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*) AS distinct_keys, COUNT(CASE WHEN n > 1 THEN 1 END) AS repeated_keys FROM (SELECT item_id, COUNT(*) AS n FROM shop_products GROUP BY item_id)
UNION ALL
SELECT 'item_reviews' AS table_name, COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*) AS distinct_keys, COUNT(CASE WHEN n > 1 THEN 1 END) AS repeated_keys FROM (SELECT snapshot_date, item_id, COUNT(*) AS n FROM item_reviews GROUP BY snapshot_date, item_id)
UNION ALL
SELECT 'shop_actions' AS table_name, COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*) AS distinct_keys, COUNT(CASE WHEN n > 1 THEN 1 END) AS repeated_keys FROM (SELECT user_id, item_id, ts, module_id, action, category, brand, COUNT(*) AS n FROM shop_actions GROUP BY user_id, item_id, ts, module_id, action, category, brand)
UNION ALL
SELECT 'item_lookup' AS table_name, COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*) AS distinct_keys, COUNT(CASE WHEN n > 1 THEN 1 END) AS repeated_keys FROM (SELECT item_id, COUNT(*) AS n FROM (SELECT DISTINCT item_id, brand, category FROM shop_actions) GROUP BY item_id)
