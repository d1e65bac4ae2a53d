-- Patterns of up to three actions over users' sessions of the last 16 days that at least 5 % of the users match.
-- X then Y: the first session with X lies before the last one with Y; in X, M, Y some session with M lies between them.
WITH recent AS (
  SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09' AND ts >= TIMESTAMP '2016-04-09' - INTERVAL 16 DAY
), gaps AS (
  SELECT user_id, ts, ts > LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
  FROM (SELECT DISTINCT user_id, ts FROM recent)
), numbered AS (
  SELECT user_id, ts, COUNT(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM gaps
), a AS (
  SELECT DISTINCT user_id, s, action FROM recent JOIN numbered USING (user_id, ts) WHERE category = 8
), sets AS (
  SELECT user_id, s, action::VARCHAR AS name, 1 AS n FROM a
  UNION ALL
  SELECT x.user_id, x.s, concat(x.action, '+', y.action), 2 FROM a x JOIN a y USING (user_id, s) WHERE x.action < y.action
  UNION ALL
  SELECT x.user_id, x.s, concat(x.action, '+', y.action, '+', z.action), 3
  FROM a x JOIN a y USING (user_id, s) JOIN a z USING (user_id, s) WHERE x.action < y.action AND y.action < z.action
), ends AS (
  SELECT user_id, name, n, MIN(s) AS first, MAX(s) AS last FROM sets GROUP BY ALL
), matched AS (
  SELECT user_id, name AS pattern FROM ends
  UNION
  SELECT user_id, concat(x.name, '>', y.name) FROM ends x JOIN ends y USING (user_id) WHERE x.n + y.n <= 3 AND x.first < y.last
  UNION
  SELECT user_id, concat(x.name, '>', m.name, '>', y.name) FROM ends x JOIN sets m USING (user_id) JOIN ends y USING (user_id)
  WHERE x.n = 1 AND m.n = 1 AND y.n = 1 AND x.first < m.s AND m.s < y.last
), users AS (
  SELECT user_id, user_id IN (
    SELECT user_id FROM shop_actions WHERE action = 4 AND category = 8
    AND ts >= TIMESTAMP '2016-04-09' AND ts < TIMESTAMP '2016-04-09' + INTERVAL 5 DAY
  ) AS buyer
  FROM (SELECT DISTINCT user_id FROM a)
), total AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (buyer) / NULLIF(COUNT(*), 0)::DOUBLE AS share FROM users
)
SELECT pattern, COUNT(*) AS users, COUNT(*) FILTER (buyer) AS buyers,
  COUNT(*) FILTER (buyer) / COUNT(*)::DOUBLE / NULLIF(ANY_VALUE(share), 0) AS lift
FROM matched JOIN users USING (user_id), total GROUP BY pattern HAVING COUNT(*) * 100 >= 5 * ANY_VALUE(n)
