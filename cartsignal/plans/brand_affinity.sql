-- Each user's share of events on each of the 20 busiest brands against the brand's share of all events.
WITH h AS (
  SELECT user_id, brand FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
), top AS (
  SELECT brand, COUNT(*) AS n FROM h GROUP BY brand ORDER BY n DESC, brand LIMIT 20
), users AS (
  SELECT user_id, COUNT(*) AS n FROM h GROUP BY user_id
), own AS (
  SELECT user_id, brand, COUNT(*) AS n FROM h GROUP BY user_id, brand
), shares AS (
  SELECT u.user_id, t.brand, COALESCE(o.n, 0) AS events, COALESCE(o.n, 0)::DOUBLE / u.n AS user_share,
    t.n::DOUBLE / (SELECT COUNT(*) FROM h) AS brand_share
  FROM users u CROSS JOIN top t LEFT JOIN own o ON o.user_id = u.user_id AND o.brand = t.brand
)
SELECT *, user_share / brand_share AS affinity FROM shares
