-- Type, rows, exact distinct values (NULL counted once) and NULLs per column.
SELECT 'shop_actions' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(user_id) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(item_id) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'ts' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT ts) + MAX(CASE WHEN ts IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(ts) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'module_id' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT module_id) + MAX(CASE WHEN module_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(module_id) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'action' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT action) + MAX(CASE WHEN action IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(action) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'category' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(category) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_actions' AS table_name, 'brand' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT brand) + MAX(CASE WHEN brand IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(brand) AS null_count FROM shop_actions
UNION ALL
SELECT 'shop_users' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(user_id) AS null_count FROM shop_users
UNION ALL
SELECT 'shop_users' AS table_name, 'age' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT age) + MAX(CASE WHEN age IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(age) AS null_count FROM shop_users
UNION ALL
SELECT 'shop_users' AS table_name, 'sex' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT sex) + MAX(CASE WHEN sex IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(sex) AS null_count FROM shop_users
UNION ALL
SELECT 'shop_users' AS table_name, 'level' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT level) + MAX(CASE WHEN level IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(level) AS null_count FROM shop_users
UNION ALL
SELECT 'shop_users' AS table_name, 'registered' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT registered) + MAX(CASE WHEN registered IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(registered) AS null_count FROM shop_users
UNION ALL
SELECT 'shop_products' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(item_id) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'a1' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT a1) + MAX(CASE WHEN a1 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(a1) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'a2' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT a2) + MAX(CASE WHEN a2 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(a2) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'a3' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT a3) + MAX(CASE WHEN a3 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(a3) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(category) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'brand' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT brand) + MAX(CASE WHEN brand IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(brand) AS null_count FROM shop_products
UNION ALL
SELECT 'item_reviews' AS table_name, 'snapshot_date' AS column_name, 'date' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT snapshot_date) + MAX(CASE WHEN snapshot_date IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(snapshot_date) AS null_count FROM item_reviews
UNION ALL
SELECT 'item_reviews' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(item_id) AS null_count FROM item_reviews
UNION ALL
SELECT 'item_reviews' AS table_name, 'review_bucket' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT review_bucket) + MAX(CASE WHEN review_bucket IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(review_bucket) AS null_count FROM item_reviews
UNION ALL
SELECT 'item_reviews' AS table_name, 'has_bad' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT has_bad) + MAX(CASE WHEN has_bad IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(has_bad) AS null_count FROM item_reviews
UNION ALL
SELECT 'item_reviews' AS table_name, 'bad_rate' AS column_name, 'double' AS data_type, COUNT(*) AS row_count, (COUNT(DISTINCT bad_rate) + MAX(CASE WHEN bad_rate IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_count, COUNT(*) - COUNT(bad_rate) AS null_count FROM item_reviews
