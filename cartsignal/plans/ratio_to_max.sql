-- Per item: whole-history counts, shares and conversions over their maxima across items.
-- Direct form over the raw event log; history is ts < 2016-04-09 00:00:00.
WITH h AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
)
, b AS (
  SELECT
    item_id,
    COUNT(CASE WHEN action = 1 THEN 1 END)::DOUBLE AS item_view_count_all,
    COUNT(CASE WHEN action = 2 THEN 1 END)::DOUBLE AS item_cart_count_all,
    COUNT(CASE WHEN action = 3 THEN 1 END)::DOUBLE AS item_uncart_count_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE AS item_order_count_all,
    COUNT(CASE WHEN action = 5 THEN 1 END)::DOUBLE AS item_follow_count_all,
    COUNT(CASE WHEN action = 6 THEN 1 END)::DOUBLE AS item_click_count_all,
    COUNT(CASE WHEN action = 1 THEN 1 END)::DOUBLE / COUNT(*) AS item_view_share_all,
    COUNT(CASE WHEN action = 2 THEN 1 END)::DOUBLE / COUNT(*) AS item_cart_share_all,
    COUNT(CASE WHEN action = 3 THEN 1 END)::DOUBLE / COUNT(*) AS item_uncart_share_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / COUNT(*) AS item_order_share_all,
    COUNT(CASE WHEN action = 5 THEN 1 END)::DOUBLE / COUNT(*) AS item_follow_share_all,
    COUNT(CASE WHEN action = 6 THEN 1 END)::DOUBLE / COUNT(*) AS item_click_share_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 1 THEN 1 END), 0) AS item_order_per_view_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 2 THEN 1 END), 0) AS item_order_per_cart_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 3 THEN 1 END), 0) AS item_order_per_uncart_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 5 THEN 1 END), 0) AS item_order_per_follow_all,
    COUNT(CASE WHEN action = 4 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN action = 6 THEN 1 END), 0) AS item_order_per_click_all
  FROM h
  GROUP BY item_id
)
SELECT
  item_id,
  item_view_count_all / NULLIF(MAX(item_view_count_all) OVER (), 0) AS item_view_count_all_to_max,
  item_cart_count_all / NULLIF(MAX(item_cart_count_all) OVER (), 0) AS item_cart_count_all_to_max,
  item_uncart_count_all / NULLIF(MAX(item_uncart_count_all) OVER (), 0) AS item_uncart_count_all_to_max,
  item_order_count_all / NULLIF(MAX(item_order_count_all) OVER (), 0) AS item_order_count_all_to_max,
  item_follow_count_all / NULLIF(MAX(item_follow_count_all) OVER (), 0) AS item_follow_count_all_to_max,
  item_click_count_all / NULLIF(MAX(item_click_count_all) OVER (), 0) AS item_click_count_all_to_max,
  item_view_share_all / NULLIF(MAX(item_view_share_all) OVER (), 0) AS item_view_share_all_to_max,
  item_cart_share_all / NULLIF(MAX(item_cart_share_all) OVER (), 0) AS item_cart_share_all_to_max,
  item_uncart_share_all / NULLIF(MAX(item_uncart_share_all) OVER (), 0) AS item_uncart_share_all_to_max,
  item_order_share_all / NULLIF(MAX(item_order_share_all) OVER (), 0) AS item_order_share_all_to_max,
  item_follow_share_all / NULLIF(MAX(item_follow_share_all) OVER (), 0) AS item_follow_share_all_to_max,
  item_click_share_all / NULLIF(MAX(item_click_share_all) OVER (), 0) AS item_click_share_all_to_max,
  item_order_per_view_all / NULLIF(MAX(item_order_per_view_all) OVER (), 0) AS item_order_per_view_all_to_max,
  item_order_per_cart_all / NULLIF(MAX(item_order_per_cart_all) OVER (), 0) AS item_order_per_cart_all_to_max,
  item_order_per_uncart_all / NULLIF(MAX(item_order_per_uncart_all) OVER (), 0) AS item_order_per_uncart_all_to_max,
  item_order_per_follow_all / NULLIF(MAX(item_order_per_follow_all) OVER (), 0) AS item_order_per_follow_all_to_max,
  item_order_per_click_all / NULLIF(MAX(item_order_per_click_all) OVER (), 0) AS item_order_per_click_all_to_max,
  MAX(item_view_count_all) OVER () AS item_view_count_all_max,
  MAX(item_cart_count_all) OVER () AS item_cart_count_all_max,
  MAX(item_uncart_count_all) OVER () AS item_uncart_count_all_max,
  MAX(item_order_count_all) OVER () AS item_order_count_all_max,
  MAX(item_follow_count_all) OVER () AS item_follow_count_all_max,
  MAX(item_click_count_all) OVER () AS item_click_count_all_max,
  MAX(item_view_share_all) OVER () AS item_view_share_all_max,
  MAX(item_cart_share_all) OVER () AS item_cart_share_all_max,
  MAX(item_uncart_share_all) OVER () AS item_uncart_share_all_max,
  MAX(item_order_share_all) OVER () AS item_order_share_all_max,
  MAX(item_follow_share_all) OVER () AS item_follow_share_all_max,
  MAX(item_click_share_all) OVER () AS item_click_share_all_max,
  MAX(item_order_per_view_all) OVER () AS item_order_per_view_all_max,
  MAX(item_order_per_cart_all) OVER () AS item_order_per_cart_all_max,
  MAX(item_order_per_uncart_all) OVER () AS item_order_per_uncart_all_max,
  MAX(item_order_per_follow_all) OVER () AS item_order_per_follow_all_max,
  MAX(item_order_per_click_all) OVER () AS item_order_per_click_all_max
FROM b
ORDER BY item_id
