-- Worst review state per item over 7 to 35-day lookbacks ending on 2016-04-09, both ends inclusive.
SELECT item_id,
  MAX(CASE WHEN snapshot_date >= DATE '2016-04-02' THEN review_bucket END) AS max_bucket_7d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-04-02' THEN has_bad END) AS max_has_bad_7d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-04-02' THEN bad_rate END) AS max_bad_rate_7d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-04-02' THEN bad_rate END) * MAX(CASE WHEN snapshot_date >= DATE '2016-04-02' THEN review_bucket END) AS bad_score_7d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-26' THEN review_bucket END) AS max_bucket_14d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-26' THEN has_bad END) AS max_has_bad_14d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-26' THEN bad_rate END) AS max_bad_rate_14d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-26' THEN bad_rate END) * MAX(CASE WHEN snapshot_date >= DATE '2016-03-26' THEN review_bucket END) AS bad_score_14d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-19' THEN review_bucket END) AS max_bucket_21d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-19' THEN has_bad END) AS max_has_bad_21d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-19' THEN bad_rate END) AS max_bad_rate_21d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-19' THEN bad_rate END) * MAX(CASE WHEN snapshot_date >= DATE '2016-03-19' THEN review_bucket END) AS bad_score_21d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-12' THEN review_bucket END) AS max_bucket_28d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-12' THEN has_bad END) AS max_has_bad_28d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-12' THEN bad_rate END) AS max_bad_rate_28d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-12' THEN bad_rate END) * MAX(CASE WHEN snapshot_date >= DATE '2016-03-12' THEN review_bucket END) AS bad_score_28d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-05' THEN review_bucket END) AS max_bucket_35d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-05' THEN has_bad END) AS max_has_bad_35d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-05' THEN bad_rate END) AS max_bad_rate_35d,
  MAX(CASE WHEN snapshot_date >= DATE '2016-03-05' THEN bad_rate END) * MAX(CASE WHEN snapshot_date >= DATE '2016-03-05' THEN review_bucket END) AS bad_score_35d
FROM item_reviews
WHERE snapshot_date <= DATE '2016-04-09'
GROUP BY item_id
