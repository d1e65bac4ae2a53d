-- Every event with its item's review snapshot of the Monday of the event's week.
SELECT a.user_id, a.item_id, a.ts, a.module_id, a.action, a.category, a.brand,
       r.review_bucket, r.has_bad, r.bad_rate
FROM shop_actions a
LEFT JOIN item_reviews r
  ON r.item_id = a.item_id AND r.snapshot_date = CAST(date_trunc('week', a.ts) AS DATE)
