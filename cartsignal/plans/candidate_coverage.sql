-- Candidate pairs for lookbacks of 1 to 60 days, with the later buyers and bought pairs among them.
WITH bought AS (
  SELECT DISTINCT user_id, item_id FROM shop_actions
  WHERE action = 4 AND category = 8 AND ts >= TIMESTAMP '2016-04-09 00:00:00' AND ts < TIMESTAMP '2016-04-14 00:00:00'
), latest AS (
  SELECT user_id, item_id, MAX(ts) AS ts FROM shop_actions
  WHERE category = 8 AND ts < TIMESTAMP '2016-04-09 00:00:00' GROUP BY user_id, item_id
), found AS (
  SELECT d.days, l.user_id, b.item_id IS NOT NULL AS hit, u.user_id IS NOT NULL AS buyer
  FROM range(1, 61) AS d(days)
  JOIN latest l ON l.ts >= TIMESTAMP '2016-04-09 00:00:00' - to_days(d.days::INT)
  LEFT JOIN bought b ON b.user_id = l.user_id AND b.item_id = l.item_id
  LEFT JOIN (SELECT DISTINCT user_id FROM bought) u ON u.user_id = l.user_id
), totals AS (
  SELECT COUNT(*) AS pairs, COUNT(DISTINCT user_id) AS buyers FROM bought
)
SELECT d.days::INT AS days, COUNT(f.user_id) AS candidates, COUNT(*) FILTER (f.hit) AS bought_candidates,
  COUNT(*) FILTER (f.hit)::DOUBLE / NULLIF(ANY_VALUE(t.pairs), 0) AS pair_coverage,
  COUNT(DISTINCT f.user_id) FILTER (f.buyer) AS covered_buyers,
  COUNT(DISTINCT f.user_id) FILTER (f.buyer)::DOUBLE / NULLIF(ANY_VALUE(t.buyers), 0) AS buyer_coverage
FROM range(1, 61) AS d(days) LEFT JOIN found f ON f.days = d.days CROSS JOIN totals t
GROUP BY d.days
