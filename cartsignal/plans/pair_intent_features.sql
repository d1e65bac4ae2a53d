-- Six recent-intent measures per target-category pair at 2016-04-09.
WITH stamps AS (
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
  SELECT a.*, n.session_id FROM shop_actions a JOIN numbered n USING (user_id, ts) WHERE a.ts < TIMESTAMP '2016-04-09 00:00:00'
), f AS (
  SELECT user_id, item_id,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' AND action = 5 THEN 1 END) AS follows15,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS events3,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN 1 END) AS pm_events3,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN session_id END) AS pm_sessions3,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' AND hour(ts) BETWEEN 13 AND 18 THEN session_id END) AS pm_sessions7,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' AND dayofweek(ts) = 5 THEN 1 END)::DOUBLE
      / NULLIF(COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END), 0) AS fri_share7
  FROM h
  GROUP BY user_id, item_id
  HAVING MAX(CASE WHEN category = 8 THEN 1 ELSE 0 END) = 1
)
SELECT * FROM f
