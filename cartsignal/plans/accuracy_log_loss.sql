-- Accuracy of buy_prob > 0.5 and mean cross-entropy of the baseline buy probability.
WITH vocab AS (
  SELECT item_id AS value FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND action = 4 AND category = 8 GROUP BY item_id
  ORDER BY COUNT(*) DESC, item_id ASC LIMIT 100
), hu AS (
  SELECT user_id,
         COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' AND category = 8 THEN 1 END) AS t7,
         COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS n7
  FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00' GROUP BY user_id
), buy AS (
  SELECT DISTINCT user_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), vi AS (
  SELECT user_id, item_id, COUNT(*) AS n FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND item_id IN (SELECT value FROM vocab) GROUP BY user_id, item_id
), vb AS (
  SELECT user_id, arg_max(item_id, (n, -item_id)) AS best_item, MAX(n)::DOUBLE / SUM(n) AS item_prob FROM vi GROUP BY user_id
), fo AS (
  SELECT user_id, arg_min(item_id, (ts, item_id)) AS first_item FROM shop_actions
  WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8 GROUP BY user_id
), pred AS (
  SELECT hu.user_id,
         CASE WHEN buy.user_id IS NULL THEN 0 ELSE 1 END AS label,
         COALESCE(hu.t7::DOUBLE / NULLIF(hu.n7, 0), 0.0) AS buy_prob,
         COALESCE(fo.first_item, -1) AS true_item,
         COALESCE(vb.best_item, -1) AS best_item,
         COALESCE(vb.item_prob, 0.0) AS item_prob
  FROM hu LEFT JOIN buy USING (user_id) LEFT JOIN vb USING (user_id) LEFT JOIN fo USING (user_id)
)
SELECT COUNT(*) AS users,
       AVG(CASE WHEN (CASE WHEN buy_prob > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(-ln(LEAST(GREATEST(CASE WHEN label = 1 THEN buy_prob ELSE 1.0 - buy_prob END, 1e-15), 1.0 - 1e-15))) AS log_loss
FROM pred
