-- Per category and week of first view: pairs viewed, then carted, then ordered, and the median hours it took.
WITH v AS (
  SELECT user_id, item_id, category, MIN(ts) AS v FROM shop_actions WHERE action = 1 GROUP BY ALL
), c AS (
  SELECT v.*, (SELECT MIN(ts) FROM shop_actions a WHERE a.action = 2 AND a.ts >= v.v
               AND a.user_id = v.user_id AND a.item_id = v.item_id AND a.category = v.category) AS c FROM v
), o AS (
  SELECT c.*,
    (SELECT MIN(ts) FROM shop_actions a WHERE a.action = 4 AND a.ts >= c.c
     AND a.user_id = c.user_id AND a.item_id = c.item_id AND a.category = c.category) AS o,
    (SELECT MIN(ts) FROM shop_actions a WHERE a.action = 4 AND a.ts >= c.v
     AND a.user_id = c.user_id AND a.item_id = c.item_id AND a.category = c.category) AS d FROM c
)
SELECT category, date_trunc('week', v)::DATE AS week_start, COUNT(*) AS viewed, COUNT(c) AS carted, COUNT(o) AS ordered,
  COUNT(*) FILTER (o IS NULL AND d IS NOT NULL) AS direct_orders,
  COUNT(c)::DOUBLE / COUNT(*) AS cart_rate, COUNT(o)::DOUBLE / NULLIF(COUNT(c), 0) AS order_rate,
  median(date_diff('second', v, o) / 3600.0) AS median_hours
FROM o GROUP BY ALL
