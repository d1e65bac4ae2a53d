-- Per-user session numbers: a new session after a gap over 1800 seconds between distinct timestamps.
WITH stamps AS (
  SELECT DISTINCT user_id, ts FROM shop_actions
), gaps AS (
  SELECT user_id, ts,
         CASE WHEN LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 1800 SECOND
              THEN 1 ELSE 0 END AS opens
  FROM stamps
), numbered AS (
  SELECT user_id, ts, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts)::BIGINT AS session_id FROM gaps
)
SELECT a.user_id, a.item_id, a.ts, a.module_id, a.action, a.category, a.brand, n.session_id
FROM shop_actions a JOIN numbered n USING (user_id, ts)
