-- Per history user: items whose latest cart add follows every removal and order of them.
WITH items AS (
  SELECT user_id, item_id,
    MAX(CASE WHEN action = 2 THEN ts END) AS added,
    MAX(CASE WHEN action IN (3, 4) THEN ts END) AS closed,
    COUNT(CASE WHEN action = 2 AND category = 8 THEN 1 END) > 0 AS in_target
  FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
  GROUP BY user_id, item_id
), marked AS (
  SELECT *, added IS NOT NULL AND (closed IS NULL OR closed < added) AS abandoned FROM items
)
SELECT user_id, COUNT(added) AS carted_items, COUNT(*) FILTER (abandoned) AS abandoned_items,
  COUNT(*) FILTER (abandoned AND in_target) AS abandoned_target_items,
  COALESCE(LIST(item_id ORDER BY item_id) FILTER (abandoned), []) AS item_ids
FROM marked GROUP BY user_id
