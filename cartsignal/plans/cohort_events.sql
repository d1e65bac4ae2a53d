-- History events of users appearing in the pair labels.
SELECT a.user_id, a.item_id, a.ts, a.module_id, a.action, a.category, a.brand
FROM shop_actions a
WHERE a.ts < TIMESTAMP '2016-04-09 00:00:00'
  AND a.user_id IN (SELECT user_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND category = 8)
