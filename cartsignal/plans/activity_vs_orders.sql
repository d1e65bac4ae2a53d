-- Per history user: history events, events of the last 28 days, target orders in the label window.
WITH h AS (SELECT user_id, COUNT(*) AS events FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00' GROUP BY user_id),
r AS (SELECT user_id, COUNT(*) AS recent_events FROM shop_actions
      WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND ts >= TIMESTAMP '2016-03-12 00:00:00' GROUP BY user_id),
o AS (SELECT user_id, COUNT(*) AS label_orders FROM shop_actions
      WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8 GROUP BY user_id)
SELECT h.user_id, h.events, r.recent_events, o.label_orders
FROM h LEFT JOIN r USING (user_id) LEFT JOIN o USING (user_id)
