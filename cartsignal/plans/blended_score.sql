-- Blended score of the most-touched-item list against next-days target orders.
WITH best AS (
  SELECT user_id, arg_max(item_id, (score, -item_id)) AS item_id, MAX(score) AS score
  FROM (SELECT user_id, item_id, COUNT(*) AS score FROM shop_actions
        WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND category = 8 GROUP BY user_id, item_id)
  GROUP BY user_id
), buyers AS (
  SELECT DISTINCT user_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), pairs AS (
  SELECT DISTINCT user_id, item_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), c AS (
  SELECT (SELECT COUNT(*) FROM best) AS predicted,
         (SELECT COUNT(*) FROM buyers) AS buyers,
         (SELECT COUNT(*) FROM best JOIN buyers USING (user_id)) AS user_hits,
         (SELECT COUNT(*) FROM best JOIN pairs USING (user_id, item_id)) AS pair_hits
), f AS (
  SELECT *, CASE WHEN user_hits = 0 OR predicted = 0 THEN 0.0
            ELSE 6 * (user_hits::DOUBLE / buyers) * (user_hits::DOUBLE / predicted) / (5 * (user_hits::DOUBLE / buyers) + user_hits::DOUBLE / predicted) END AS f11,
       CASE WHEN pair_hits = 0 OR predicted = 0 THEN 0.0
            ELSE 5 * (pair_hits::DOUBLE / buyers) * (pair_hits::DOUBLE / predicted) / (2 * (pair_hits::DOUBLE / buyers) + 3 * (pair_hits::DOUBLE / predicted)) END AS f12
  FROM c
)
SELECT predicted, buyers, user_hits, pair_hits, f11, f12, 0.4 * f11 + 0.6 * f12 AS score FROM f
