-- Rows, NULLs and invalid values of every coded column.
WITH u AS (
  SELECT *, regexp_replace(age, '^\s+|\s+$', '', 'g') AS band,
    regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(registered, '%Y-%m-%d') IS NOT NULL AS dated
  FROM shop_users
), values_of AS (
  SELECT 'shop_actions' AS table_name, UNNEST([
    {'c': 'ts', 'n': ts IS NULL, 'ok': ts >= TIMESTAMP '2016-02-01 00:00:00' AND ts < TIMESTAMP '2016-04-16 00:00:00'},
    {'c': 'action', 'n': action IS NULL, 'ok': action BETWEEN 1 AND 6},
    {'c': 'category', 'n': category IS NULL, 'ok': category BETWEEN 4 AND 11},
    {'c': 'module_id', 'n': module_id IS NULL, 'ok': module_id BETWEEN 0 AND 348}]) AS v FROM shop_actions
  UNION ALL
  SELECT 'shop_users', UNNEST([
    {'c': 'age', 'n': age IS NULL, 'ok': band IN ('-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上')},
    {'c': 'sex', 'n': sex IS NULL, 'ok': sex BETWEEN 0 AND 2},
    {'c': 'level', 'n': level IS NULL, 'ok': level BETWEEN 1 AND 5},
    {'c': 'registered', 'n': registered IS NULL, 'ok': dated}]) FROM u
  UNION ALL
  SELECT 'shop_products', UNNEST([
    {'c': 'a1', 'n': a1 IS NULL, 'ok': a1 IN (-1, 1, 2, 3)},
    {'c': 'a2', 'n': a2 IS NULL, 'ok': a2 IN (-1, 1, 2)},
    {'c': 'a3', 'n': a3 IS NULL, 'ok': a3 IN (-1, 1, 2)},
    {'c': 'category', 'n': category IS NULL, 'ok': category = 8}]) FROM shop_products
  UNION ALL
  SELECT 'item_reviews', UNNEST([
    {'c': 'snapshot_date', 'n': snapshot_date IS NULL, 'ok': snapshot_date BETWEEN DATE '2016-02-01' AND DATE '2016-04-15'},
    {'c': 'review_bucket', 'n': review_bucket IS NULL, 'ok': review_bucket BETWEEN 0 AND 4},
    {'c': 'has_bad', 'n': has_bad IS NULL, 'ok': has_bad IN (0, 1)},
    {'c': 'bad_rate', 'n': bad_rate IS NULL, 'ok': bad_rate BETWEEN 0 AND 1}]) FROM item_reviews
)
SELECT table_name, v.c AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (v.n) AS null_count,
  COUNT(*) FILTER (NOT v.n AND NOT v.ok) AS invalid_count
FROM values_of GROUP BY table_name, v.c
