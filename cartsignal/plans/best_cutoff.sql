-- Cutoff on the 0.0001 grid maximizing the blended score of the baseline predictions, ties to the highest.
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
), buyers AS (
  SELECT DISTINCT user_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), pairs AS (
  SELECT DISTINCT user_id, item_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), grid AS (
  SELECT i::DOUBLE / 10000.0 AS t FROM range(1, 10001) r(i)
), c AS (
  SELECT g.t,
         COUNT(p.user_id) AS predicted,
         COUNT(b.user_id) AS user_hits,
         COUNT(q.user_id) AS pair_hits
  FROM grid g
  LEFT JOIN pred p ON p.buy_prob >= g.t AND p.best_item <> -1
  LEFT JOIN buyers b ON b.user_id = p.user_id
  LEFT JOIN pairs q ON q.user_id = p.user_id AND q.item_id = p.best_item
  GROUP BY g.t
), s AS (
  SELECT t, predicted, CASE WHEN user_hits = 0 OR predicted = 0 THEN 0.0
            ELSE 6 * (user_hits::DOUBLE / (SELECT COUNT(*) FROM buyers)) * (user_hits::DOUBLE / predicted) / (5 * (user_hits::DOUBLE / (SELECT COUNT(*) FROM buyers)) + user_hits::DOUBLE / predicted) END AS f11,
         CASE WHEN pair_hits = 0 OR predicted = 0 THEN 0.0
            ELSE 5 * (pair_hits::DOUBLE / (SELECT COUNT(*) FROM buyers)) * (pair_hits::DOUBLE / predicted) / (2 * (pair_hits::DOUBLE / (SELECT COUNT(*) FROM buyers)) + 3 * (pair_hits::DOUBLE / predicted)) END AS f12
  FROM c
), best AS (
  SELECT t AS cutoff, 0.4 * f11 + 0.6 * f12 AS score, predicted AS users FROM s
  ORDER BY score DESC, t DESC LIMIT 1
)
SELECT cutoff, score, users FROM best
