-- Target-category order rows per item, with the total and the number of ordered items.
WITH o AS (
  SELECT item_id, COUNT(*) AS orders FROM shop_actions WHERE action = 4 AND category = 8 GROUP BY item_id
)
SELECT item_id, orders, SUM(orders) OVER ()::BIGINT AS total_orders, COUNT(*) OVER () AS ordered_items FROM o
