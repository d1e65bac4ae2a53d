-- Events before the end of the five-day label window, tagged by frame.
SELECT user_id, item_id, ts, module_id, action, category, brand,
       CASE WHEN ts < TIMESTAMP '2016-04-09 00:00:00' THEN 'history' ELSE 'label' END AS frame
FROM shop_actions
WHERE ts < TIMESTAMP '2016-04-14 00:00:00'
