-- Distinct target-category pairs active in the 16 days before the cutoff.
SELECT DISTINCT user_id, item_id FROM shop_actions
WHERE ts >= TIMESTAMP '2016-03-24 00:00:00' AND ts < TIMESTAMP '2016-04-09 00:00:00' AND category = 8
