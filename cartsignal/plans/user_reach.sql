-- Per item and window: exact distinct users per action.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT
  item_id,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_view_users_3d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_cart_users_3d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_uncart_users_3d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_order_users_3d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_follow_users_3d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END) AS item_click_users_3d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_view_users_7d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_cart_users_7d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_uncart_users_7d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_order_users_7d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_follow_users_7d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END) AS item_click_users_7d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_view_users_15d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_cart_users_15d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_uncart_users_15d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_order_users_15d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_follow_users_15d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END) AS item_click_users_15d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_view_users_30d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_cart_users_30d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_uncart_users_30d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_order_users_30d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_follow_users_30d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END) AS item_click_users_30d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_view_users_45d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_cart_users_45d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_uncart_users_45d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_order_users_45d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_follow_users_45d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END) AS item_click_users_45d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_view_users_60d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_cart_users_60d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_uncart_users_60d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_order_users_60d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_follow_users_60d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END) AS item_click_users_60d,
  COUNT(DISTINCT CASE WHEN action = 1 AND TRUE THEN user_id END) AS item_view_users_all,
  COUNT(DISTINCT CASE WHEN action = 2 AND TRUE THEN user_id END) AS item_cart_users_all,
  COUNT(DISTINCT CASE WHEN action = 3 AND TRUE THEN user_id END) AS item_uncart_users_all,
  COUNT(DISTINCT CASE WHEN action = 4 AND TRUE THEN user_id END) AS item_order_users_all,
  COUNT(DISTINCT CASE WHEN action = 5 AND TRUE THEN user_id END) AS item_follow_users_all,
  COUNT(DISTINCT CASE WHEN action = 6 AND TRUE THEN user_id END) AS item_click_users_all
FROM h
GROUP BY item_id
ORDER BY item_id
