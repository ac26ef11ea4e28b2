-- Unordered pairs of different users following each other, with the later deciding time.
WITH edges_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action, max(ts) AS since
  FROM feed_follows GROUP BY follower, followee
),
edges AS (SELECT follower, followee, since FROM edges_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts, max(content) AS content
  FROM feed_posts GROUP BY author, ts
)
SELECT a.follower AS user_a, a.followee AS user_b, greatest(a.since, b.since) AS since
FROM edges a JOIN edges b ON a.follower = b.followee AND a.followee = b.follower
WHERE a.follower < a.followee
