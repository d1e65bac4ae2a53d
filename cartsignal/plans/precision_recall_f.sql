-- Precision, recall and F of the rule at 2016-04-09 against target buyers of the next five days.
WITH t AS (
  SELECT user_id,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-04 00:00:00' AND action = 2 THEN 1 END) AS carts5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-04 00:00:00' AND action = 5 THEN 1 END) AS follows5,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-03 00:00:00' AND action = 2 THEN 1 END) AS carts6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-03 00:00:00' AND action = 5 THEN 1 END) AS follows6,
    COUNT(CASE WHEN ts >= TIMESTAMP '2016-04-03 00:00:00' AND action = 6 THEN 1 END) AS clicks6,
    COUNT(DISTINCT CASE WHEN ts >= TIMESTAMP '2016-04-03 00:00:00' THEN item_id END) AS items6
  FROM shop_actions
  WHERE ts < TIMESTAMP '2016-04-09 00:00:00' AND category = 8
  GROUP BY user_id
), u AS (
  SELECT user_id, level,
         CASE WHEN DATE '2016-04-09' - (CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END) <= 10 THEN 1 ELSE 0 END AS reg10
  FROM shop_users
), rule AS (
  SELECT t.*,
    CASE WHEN (   (t.carts6 BETWEEN 0 AND 4 AND t.follows6 = 2)
               OR (t.carts6 BETWEEN 3 AND 5 AND t.clicks6 > 15)
               OR t.follows5 > 1 OR t.carts5 > 1 OR COALESCE(u.reg10, 0) = 1)
              AND t.items6 <= 3 AND COALESCE(u.level BETWEEN 3 AND 5, FALSE)
         THEN 1 ELSE 0 END AS selected
  FROM t LEFT JOIN u USING (user_id)
), b AS (
  SELECT DISTINCT user_id FROM shop_actions WHERE ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00' AND action = 4 AND category = 8
), h AS (SELECT DISTINCT user_id FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'),
lab AS (SELECT h.user_id, CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS label FROM h LEFT JOIN b USING (user_id)),
c AS (
  SELECT COUNT(CASE WHEN selected = 1 AND COALESCE(label, 0) = 1 THEN 1 END) AS tp,
         COUNT(CASE WHEN selected = 1 AND COALESCE(label, 0) = 0 THEN 1 END) AS fp,
         COUNT(CASE WHEN selected = 0 AND COALESCE(label, 0) = 1 THEN 1 END) AS fn
  FROM rule LEFT JOIN lab USING (user_id)
), pr AS (
  SELECT tp, fp, fn, tp::DOUBLE / NULLIF(tp + fp, 0) AS precision, tp::DOUBLE / NULLIF(tp + fn, 0) AS recall FROM c
)
SELECT tp, fp, fn, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision = 0 OR recall = 0 THEN 0.0
            ELSE 6 * precision * recall / (5 * recall + precision) END AS f
FROM pr
