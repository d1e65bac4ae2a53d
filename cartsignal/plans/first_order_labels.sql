-- Per history user: first target item ordered in the label window (-1 if none) and its one-hot over the vocabulary.
WITH vocab AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) - 1 AS pos FROM (
    SELECT item_id AS value, COUNT(*) AS count FROM shop_actions
    WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND action = 4 AND category = 8 GROUP BY item_id
    ORDER BY count DESC, value ASC LIMIT 100)
), k AS (SELECT COUNT(*) AS k FROM vocab),
users AS (SELECT DISTINCT user_id FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'),
firsts AS (
  SELECT user_id, arg_min(item_id, (ts, item_id)) AS first_item FROM shop_actions
  WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8 GROUP BY user_id
)
SELECT u.user_id, COALESCE(f.first_item, -1) AS first_item,
       CAST(list_transform(range(k.k), lambda i: CASE WHEN i = v.pos THEN 1 ELSE 0 END) AS INTEGER[]) AS one_hot
FROM users u LEFT JOIN firsts f USING (user_id)
LEFT JOIN vocab v ON v.value = COALESCE(f.first_item, -1)
CROSS JOIN k
