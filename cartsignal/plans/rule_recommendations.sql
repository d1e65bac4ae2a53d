-- Each rule-selected user at 2016-04-16 with their highest intent-scored target item.
WITH t AS (
  SELECT user_id,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-11 00:00:00' AND action = 2 THEN 1 END) AS carts5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-11 00:00:00' AND action = 5 THEN 1 END) AS follows5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 2 THEN 1 END) AS carts6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 5 THEN 1 END) AS follows6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 6 THEN 1 END) AS clicks6,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' THEN item_id END) AS items6
  FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-16 00:00:00' AND category = 8
  GROUP BY user_id
), u AS (
  SELECT user_id, level,
         CASE WHEN DATE '2016-04-16' - (CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END) <= 10 THEN 1 ELSE 0 END AS reg10
  FROM shop_users
), rule AS (
  SELECT t.*,
    CASE WHEN (   (t.carts6 BETWEEN 0 AND 4 AND t.follows6 = 2)
               OR (t.carts6 BETWEEN 3 AND 5 AND t.clicks6 > 15)
               OR t.follows5 > 1 OR t.carts5 > 1 OR COALESCE(u.reg10, 0) = 1)
              AND t.items6 <= 3 AND COALESCE(u.level BETWEEN 3 AND 5, FALSE)
         THEN 1 ELSE 0 END AS selected
  FROM t LEFT JOIN u USING (user_id)
), stamps AS (
  SELECT DISTINCT user_id, ts FROM shop_actions
), gaps AS (
  SELECT user_id, ts,
         CASE WHEN LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 1800 SECOND
              THEN 1 ELSE 0 END AS opens
  FROM stamps
), numbered AS (
  SELECT user_id, ts, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_id FROM gaps
), h AS (
  SELECT a.*, n.session_id FROM shop_actions a JOIN numbered n USING (user_id, ts) WHERE a.ts < TIMESTAMP '2016-04-16 00:00:00'
), f AS (
  SELECT user_id, item_id,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-01 00:00:00' AND action = 5 THEN 1 END) AS follows15,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-13 00:00:00' THEN 1 END) AS events3,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-13 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN 1 END) AS pm_events3,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-13 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN session_id END) AS pm_sessions3,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-09 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN session_id END) AS pm_sessions7,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-09 00:00:00' AND dayofweek(ts) = 5 THEN 1 END)::DOUBLE
      / NULLIF(COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-09 00:00:00' THEN 1 END), 0) AS fri_share7
  FROM h
  GROUP BY user_id, item_id
  HAVING MAX(CASE WHEN category = 8 THEN 1 ELSE 0 END) = 1
), s AS (
  SELECT user_id, item_id,
    1.0 / (1.0 + exp(-(-3.0 + 0.8 * follows15 + 0.05 * events3 + 0.1 * pm_events3 + 0.3 * pm_sessions3
                       + 0.2 * pm_sessions7 + 0.5 * COALESCE(fri_share7, 0.0)))) AS score
  FROM f
)
SELECT s.user_id, arg_max(s.item_id, (s.score, -s.item_id)) AS item_id
FROM s JOIN rule r ON r.user_id = s.user_id AND r.selected = 1
GROUP BY s.user_id
