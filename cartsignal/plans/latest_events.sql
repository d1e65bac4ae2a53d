-- Each user's 500 newest history events, rank 1 newest.
WITH h AS (SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id DESC NULLS LAST, action DESC NULLS LAST, module_id DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST) AS rank FROM h)
SELECT user_id, item_id, ts, module_id, action, category, brand, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 500
