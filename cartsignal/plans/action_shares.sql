-- Per item: windowed action count over the item's whole-history count.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT
  item_id,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_3d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_3d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_3d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_3d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_3d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_3d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_7d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_7d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_7d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_7d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_7d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_7d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_15d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_15d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_15d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_15d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_15d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_15d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_30d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_30d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_30d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_30d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_30d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_30d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_45d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_45d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_45d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_45d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_45d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_45d,
  COUNT(CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_60d,
  COUNT(CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_60d,
  COUNT(CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_60d,
  COUNT(CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_60d,
  COUNT(CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_60d,
  COUNT(CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_60d,
  COUNT(CASE WHEN action = 1 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_all,
  COUNT(CASE WHEN action = 2 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_all,
  COUNT(CASE WHEN action = 3 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_all,
  COUNT(CASE WHEN action = 4 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_all,
  COUNT(CASE WHEN action = 5 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_all,
  COUNT(CASE WHEN action = 6 AND TRUE THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_all
FROM h
GROUP BY item_id
ORDER BY item_id
