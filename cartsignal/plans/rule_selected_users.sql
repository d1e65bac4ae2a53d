-- The default purchase rule at 2016-04-16 over recent target-category counts.
WITH t AS (
  SELECT user_id,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-11 00:00:00' AND action = 2 THEN 1 END) AS carts5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-11 00:00:00' AND action = 5 THEN 1 END) AS follows5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 2 THEN 1 END) AS carts6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 5 THEN 1 END) AS follows6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' AND action = 6 THEN 1 END) AS clicks6,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-10 00:00:00' THEN item_id END) AS items6
  FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-16 00:00:00' AND category = 8
  GROUP BY user_id
), u AS (
  SELECT user_id, level,
         CASE WHEN DATE '2016-04-16' - (CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END) <= 10 THEN 1 ELSE 0 END AS reg10
  FROM shop_users
), rule AS (
  SELECT t.*,
    CASE WHEN (   (t.carts6 BETWEEN 0 AND 4 AND t.follows6 = 2)
               OR (t.carts6 BETWEEN 3 AND 5 AND t.clicks6 > 15)
               OR t.follows5 > 1 OR t.carts5 > 1 OR COALESCE(u.reg10, 0) = 1)
              AND t.items6 <= 3 AND COALESCE(u.level BETWEEN 3 AND 5, FALSE)
         THEN 1 ELSE 0 END AS selected
  FROM t LEFT JOIN u USING (user_id)
)
SELECT user_id, carts5, follows5, carts6, follows6, clicks6, items6, selected FROM rule
