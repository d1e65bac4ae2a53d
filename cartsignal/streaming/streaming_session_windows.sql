-- One row per user session (new session after a gap over 1800 seconds).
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
)
SELECT a.user_id, MIN(a.ts) AS session_start, MAX(a.ts) AS session_end, COUNT(*) AS events,
       COUNT(CASE WHEN a.action = 4 THEN 1 END) AS orders
FROM shop_actions a JOIN numbered n USING (user_id, ts)
GROUP BY a.user_id, n.session_id
