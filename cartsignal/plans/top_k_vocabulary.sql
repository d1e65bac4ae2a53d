-- Top 100 target items by history orders and top 20 brands by history events, indexed by ascending value.
WITH items AS (
  SELECT item_id AS value, COUNT(*) AS count FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND action = 4 AND category = 8 GROUP BY item_id
  ORDER BY count DESC, value ASC LIMIT 100
), brands AS (
  SELECT CAST(brand AS BIGINT) AS value, COUNT(*) AS count FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-09 00:00:00' GROUP BY brand
  ORDER BY count DESC, value ASC LIMIT 20
)
SELECT 'item' AS vocab, value, count, CAST(ROW_NUMBER() OVER (ORDER BY value) - 1 AS INTEGER) AS index FROM items
UNION ALL
SELECT 'brand' AS vocab, value, count, CAST(ROW_NUMBER() OVER (ORDER BY value) - 1 AS INTEGER) AS index FROM brands
