-- Frequency of every value of the categorical columns; NULL is its own value.
SELECT 'shop_actions' AS table_name, 'module_id' AS column_name, CAST(module_id AS VARCHAR) AS value, COUNT(*) AS count FROM shop_actions GROUP BY module_id
UNION ALL
SELECT 'shop_actions' AS table_name, 'action' AS column_name, CAST(action AS VARCHAR) AS value, COUNT(*) AS count FROM shop_actions GROUP BY action
UNION ALL
SELECT 'shop_actions' AS table_name, 'category' AS column_name, CAST(category AS VARCHAR) AS value, COUNT(*) AS count FROM shop_actions GROUP BY category
UNION ALL
SELECT 'shop_actions' AS table_name, 'brand' AS column_name, CAST(brand AS VARCHAR) AS value, COUNT(*) AS count FROM shop_actions GROUP BY brand
UNION ALL
SELECT 'shop_users' AS table_name, 'age' AS column_name, CAST(age AS VARCHAR) AS value, COUNT(*) AS count FROM shop_users GROUP BY age
UNION ALL
SELECT 'shop_users' AS table_name, 'sex' AS column_name, CAST(sex AS VARCHAR) AS value, COUNT(*) AS count FROM shop_users GROUP BY sex
UNION ALL
SELECT 'shop_users' AS table_name, 'level' AS column_name, CAST(level AS VARCHAR) AS value, COUNT(*) AS count FROM shop_users GROUP BY level
