-- Per item and window: orders over each other action's count.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT
  item_id,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END), 0) AS item_order_per_view_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END), 0) AS item_order_per_cart_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END), 0) AS item_order_per_follow_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END), 0) AS item_order_per_click_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS item_order_per_view_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS item_order_per_cart_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS item_order_per_follow_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS item_order_per_click_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END), 0) AS item_order_per_view_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END), 0) AS item_order_per_cart_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END), 0) AS item_order_per_follow_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END), 0) AS item_order_per_click_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END), 0) AS item_order_per_view_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END), 0) AS item_order_per_cart_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END), 0) AS item_order_per_follow_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END), 0) AS item_order_per_click_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END), 0) AS item_order_per_view_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END), 0) AS item_order_per_cart_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END), 0) AS item_order_per_follow_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END), 0) AS item_order_per_click_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END), 0) AS item_order_per_view_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END), 0) AS item_order_per_cart_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END), 0) AS item_order_per_uncart_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END), 0) AS item_order_per_follow_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END), 0) AS item_order_per_click_60d,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 AND TRUE THEN 1 END), 0) AS item_order_per_view_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 AND TRUE THEN 1 END), 0) AS item_order_per_cart_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 AND TRUE THEN 1 END), 0) AS item_order_per_uncart_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 AND TRUE THEN 1 END), 0) AS item_order_per_follow_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 AND TRUE THEN 1 END), 0) AS item_order_per_click_all
FROM h
GROUP BY item_id
ORDER BY item_id
