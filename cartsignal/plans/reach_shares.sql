-- Per item and window: distinct users per action over distinct users in the window.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT
  item_id,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_view_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_cart_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_order_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_follow_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN user_id END), 0) AS item_click_user_share_3d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_view_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_cart_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_order_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_follow_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN user_id END), 0) AS item_click_user_share_7d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_view_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_cart_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_order_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_follow_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN user_id END), 0) AS item_click_user_share_15d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_view_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_cart_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_order_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_follow_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN user_id END), 0) AS item_click_user_share_30d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_view_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_cart_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_order_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_follow_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN user_id END), 0) AS item_click_user_share_45d,
  COUNT(DISTINCT CASE WHEN action = 1 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_view_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 2 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_cart_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 3 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_uncart_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 4 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_order_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 5 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_follow_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 6 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN user_id END), 0) AS item_click_user_share_60d,
  COUNT(DISTINCT CASE WHEN action = 1 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_view_user_share_all,
  COUNT(DISTINCT CASE WHEN action = 2 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_cart_user_share_all,
  COUNT(DISTINCT CASE WHEN action = 3 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_uncart_user_share_all,
  COUNT(DISTINCT CASE WHEN action = 4 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_order_user_share_all,
  COUNT(DISTINCT CASE WHEN action = 5 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_follow_user_share_all,
  COUNT(DISTINCT CASE WHEN action = 6 AND TRUE THEN user_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN TRUE THEN user_id END), 0) AS item_click_user_share_all
FROM h
GROUP BY item_id
ORDER BY item_id
