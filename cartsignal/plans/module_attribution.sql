-- Per page module: clicks, users, and the orders whose last or first click on the item came through it.
WITH clicks AS (
  SELECT DISTINCT user_id, item_id, ts, module_id FROM shop_actions WHERE action = 6 AND module_id IS NOT NULL
), orders AS (
  SELECT DISTINCT user_id, item_id, ts FROM shop_actions WHERE action = 4
), credited AS (
  SELECT o.user_id, o.item_id, o.ts,
    (SELECT module_id FROM clicks c WHERE c.user_id = o.user_id AND c.item_id = o.item_id AND c.ts <= o.ts
     ORDER BY c.ts DESC, module_id LIMIT 1) AS last,
    (SELECT module_id FROM clicks c WHERE c.user_id = o.user_id AND c.item_id = o.item_id AND c.ts <= o.ts
     ORDER BY c.ts, module_id LIMIT 1) AS first
  FROM orders o
), rows AS (
  SELECT module_id, COUNT(*) AS clicks, COUNT(DISTINCT user_id) AS users, 0 AS l, 0 AS f FROM clicks GROUP BY module_id
  UNION ALL SELECT last, 0, 0, 1, 0 FROM credited
  UNION ALL SELECT first, 0, 0, 0, 1 FROM credited
)
SELECT module_id, SUM(clicks)::BIGINT AS clicks, SUM(users)::BIGINT AS users,
  SUM(l)::BIGINT AS last_click_orders, SUM(f)::BIGINT AS first_click_orders
FROM rows GROUP BY module_id
