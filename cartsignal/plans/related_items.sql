-- The ten target items most similar to each by the sessions that hold both, over the sessions that hold either.
WITH gaps AS (
  SELECT user_id, ts, ts > LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
  FROM (SELECT DISTINCT user_id, ts FROM shop_actions)
), numbered AS (
  SELECT user_id, ts, COUNT(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM gaps
), held AS (
  SELECT DISTINCT user_id, s, item_id FROM shop_actions JOIN numbered USING (user_id, ts) WHERE category = 8
), own AS (
  SELECT item_id, COUNT(*) AS n FROM held GROUP BY item_id
), pairs AS (
  SELECT x.item_id, y.item_id AS related_item_id, COUNT(*) AS shared_sessions
  FROM held x JOIN held y USING (user_id, s) WHERE x.item_id <> y.item_id GROUP BY ALL HAVING COUNT(*) >= 2
), scored AS (
  SELECT p.*, shared_sessions / (a.n + b.n - shared_sessions)::DOUBLE AS similarity
  FROM pairs p JOIN own a ON a.item_id = p.item_id JOIN own b ON b.item_id = related_item_id
)
SELECT item_id,
  ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY similarity DESC, shared_sessions DESC, related_item_id)::INTEGER AS rank,
  related_item_id, shared_sessions, similarity
FROM scored QUALIFY rank <= 10
