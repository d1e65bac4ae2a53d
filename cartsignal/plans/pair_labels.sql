-- Target-category pairs active in the label window; 1 when the pair has an order there.
SELECT user_id, item_id, MAX(CASE WHEN action = 4 THEN 1 ELSE 0 END) AS label
FROM shop_actions
WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND category = 8
GROUP BY user_id, item_id
