-- Per user: the target item with most history events, ties to the lowest item id.
WITH best AS (
  SELECT user_id, arg_max(item_id, (score, -item_id)) AS item_id, MAX(score) AS score
  FROM (SELECT user_id, item_id, COUNT(*) AS score FROM shop_actions
        WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND category = 8 GROUP BY user_id, item_id)
  GROUP BY user_id
)
SELECT user_id, item_id, score FROM best
