-- Review state of every item on 2016-04-04.
SELECT item_id, review_bucket, has_bad, bad_rate FROM item_reviews WHERE snapshot_date = DATE '2016-04-04'
