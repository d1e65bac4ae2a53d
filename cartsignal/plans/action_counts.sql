-- Per item: events of each action per lookback window.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT
  item_id,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_view_count_3d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_cart_count_3d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_uncart_count_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_order_count_3d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_follow_count_3d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS item_click_count_3d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_view_count_7d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_cart_count_7d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_uncart_count_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_order_count_7d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_follow_count_7d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS item_click_count_7d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_view_count_15d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_cart_count_15d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_uncart_count_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_order_count_15d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_follow_count_15d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS item_click_count_15d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_view_count_30d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_cart_count_30d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_uncart_count_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_order_count_30d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_follow_count_30d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS item_click_count_30d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_view_count_45d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_cart_count_45d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_uncart_count_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_order_count_45d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_follow_count_45d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS item_click_count_45d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_view_count_60d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_cart_count_60d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_uncart_count_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_order_count_60d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_follow_count_60d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS item_click_count_60d,
  COUNT(CASE WHEN action = 1 AND TRUE THEN 1 END) AS item_view_count_all,
  COUNT(CASE WHEN action = 2 AND TRUE THEN 1 END) AS item_cart_count_all,
  COUNT(CASE WHEN action = 3 AND TRUE THEN 1 END) AS item_uncart_count_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END) AS item_order_count_all,
  COUNT(CASE WHEN action = 5 AND TRUE THEN 1 END) AS item_follow_count_all,
  COUNT(CASE WHEN action = 6 AND TRUE THEN 1 END) AS item_click_count_all
FROM h
GROUP BY item_id
ORDER BY item_id
