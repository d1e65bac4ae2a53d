-- Per user: events inside and outside the target category per window, and their share of all history events.
SELECT user_id,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS user_target_3d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_3d_share,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS user_target_7d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_7d_share,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS user_target_15d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_15d_share,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS user_target_30d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_30d_share,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS user_target_45d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_45d_share,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS user_target_60d_count,
  COUNT(CASE WHEN category = 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_target_60d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END) AS user_other_3d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-06 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_3d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END) AS user_other_7d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-04-02 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_7d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END) AS user_other_15d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-25 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_15d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END) AS user_other_30d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-03-10 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_30d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END) AS user_other_45d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-24 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_45d_share,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END) AS user_other_60d_count,
  COUNT(CASE WHEN category <> 8 AND ts >= TIMESTAMP '2016-02-09 00:00:00' THEN 1 END)::DOUBLE / COUNT(*) AS user_other_60d_share
FROM shop_actions
WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
GROUP BY user_id
