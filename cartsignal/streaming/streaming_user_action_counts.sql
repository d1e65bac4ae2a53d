-- Event count and latest timestamp per (user, action) over the whole log.
SELECT user_id, action, COUNT(*) AS events, MAX(ts) AS last_ts FROM shop_actions GROUP BY user_id, action
