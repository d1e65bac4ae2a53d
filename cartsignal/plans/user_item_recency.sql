-- Hours from each pair's latest view, cart add and follow to the cutoff.
SELECT user_id, item_id,
  date_diff('second', MAX(CASE WHEN action = 1 THEN ts END), TIMESTAMP '2016-04-09 00:00:00') / 3600.0 AS hours_since_view,
  date_diff('second', MAX(CASE WHEN action = 2 THEN ts END), TIMESTAMP '2016-04-09 00:00:00') / 3600.0 AS hours_since_cart,
  date_diff('second', MAX(CASE WHEN action = 5 THEN ts END), TIMESTAMP '2016-04-09 00:00:00') / 3600.0 AS hours_since_follow
FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'
GROUP BY user_id, item_id
