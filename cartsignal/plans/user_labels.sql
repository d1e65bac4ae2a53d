-- History users; 1 when they order in the target category during the label window.
SELECT h.user_id, CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS label
FROM (SELECT DISTINCT user_id FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00') h
LEFT JOIN (SELECT DISTINCT user_id FROM shop_actions
           WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8) b USING (user_id)
