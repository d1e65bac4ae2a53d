-- One-hot item attributes of the scoring pairs, with features numbered over the training pairs.
WITH train AS (
  SELECT DISTINCT item_id FROM shop_actions
  WHERE category = 8 AND ts >= TIMESTAMP '2016-03-24 00:00:00' AND ts < TIMESTAMP '2016-04-09 00:00:00'
), score AS (
  SELECT DISTINCT user_id, item_id FROM shop_actions
  WHERE category = 8 AND ts >= TIMESTAMP '2016-03-31 00:00:00' AND ts < TIMESTAMP '2016-04-16 00:00:00'
), items AS (
  SELECT i.item_id, UNNEST(['a1=' || COALESCE(a1, -1), 'a2=' || COALESCE(a2, -1), 'a3=' || COALESCE(a3, -1),
                            'brand=' || COALESCE(brand, -1), 'category=' || COALESCE(category, -1)]) AS feature
  FROM (SELECT item_id FROM train UNION SELECT item_id FROM score) i LEFT JOIN shop_products p ON p.item_id = i.item_id
), features AS (
  SELECT feature, (ROW_NUMBER() OVER (ORDER BY feature) - 1)::INT AS number
  FROM (SELECT DISTINCT feature FROM items JOIN train USING (item_id))
)
SELECT s.user_id, s.item_id, COALESCE(LIST(f.number ORDER BY f.number) FILTER (f.number IS NOT NULL), []) AS features,
  (SELECT COUNT(*)::INT FROM features) AS width
FROM score s JOIN items i USING (item_id) LEFT JOIN features f USING (feature)
GROUP BY s.user_id, s.item_id
