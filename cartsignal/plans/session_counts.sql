-- Per user and window: distinct sessions touching the target category and others, and their share of the window's sessions.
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
  SELECT a.*, n.session_id FROM shop_actions a JOIN numbered n USING (user_id, ts)
  WHERE a.ts < TIMESTAMP '2016-04-09 00:00:00'
)
SELECT user_id,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END) AS user_target_sessions_3d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END), 0) AS user_target_sessions_3d_share,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END) AS user_target_sessions_7d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END), 0) AS user_target_sessions_7d_share,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END) AS user_target_sessions_15d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END), 0) AS user_target_sessions_15d_share,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END) AS user_target_sessions_30d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END), 0) AS user_target_sessions_30d_share,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END) AS user_target_sessions_45d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END), 0) AS user_target_sessions_45d_share,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END) AS user_target_sessions_60d_count,
  COUNT(DISTINCT CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END), 0) AS user_target_sessions_60d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END) AS user_other_sessions_3d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-06 00:00:00' THEN session_id END), 0) AS user_other_sessions_3d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END) AS user_other_sessions_7d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-02 00:00:00' THEN session_id END), 0) AS user_other_sessions_7d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END) AS user_other_sessions_15d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-25 00:00:00' THEN session_id END), 0) AS user_other_sessions_15d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END) AS user_other_sessions_30d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-03-10 00:00:00' THEN session_id END), 0) AS user_other_sessions_30d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END) AS user_other_sessions_45d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-24 00:00:00' THEN session_id END), 0) AS user_other_sessions_45d_share,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END) AS user_other_sessions_60d_count,
  COUNT(DISTINCT CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END)::DOUBLE / NULLIF(COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-02-09 00:00:00' THEN session_id END), 0) AS user_other_sessions_60d_share
FROM h
GROUP BY user_id
