-- Seconds to the next newer event of the user and to the newest history event overall.
WITH h AS (SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id DESC NULLS LAST, action DESC NULLS LAST, module_id DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST) AS rank FROM h)
SELECT user_id, CAST(rank AS INTEGER) AS rank, ts,
       COALESCE(CAST(epoch(LAG(ts) OVER (PARTITION BY user_id ORDER BY rank)) - epoch(ts) AS BIGINT), 9999999) AS seconds_to_next,
       CAST(epoch((SELECT MAX(ts) FROM h)) - epoch(ts) AS BIGINT) AS seconds_to_end
FROM r WHERE rank <= 500
