-- Order rows per category in each daypart over the whole log.
SELECT category,
  COUNT(CASE WHEN action = 4 AND hour(ts) BETWEEN 2 AND 8 THEN 1 END) AS orders_p0208,
  COUNT(CASE WHEN action = 4 AND hour(ts) BETWEEN 9 AND 12 THEN 1 END) AS orders_p0912,
  COUNT(CASE WHEN action = 4 AND hour(ts) BETWEEN 13 AND 18 THEN 1 END) AS orders_p1318,
  COUNT(CASE WHEN action = 4 AND (hour(ts) >= 19 OR hour(ts) <= 1) THEN 1 END) AS orders_p1901
FROM shop_actions
GROUP BY category
