-- Current followers of three watched users.
WITH edges_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action, max(ts) AS since
  FROM feed_follows GROUP BY follower, followee
),
edges AS (SELECT follower, followee, since FROM edges_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts, max(content) AS content
  FROM feed_posts GROUP BY author, ts
)
SELECT followee AS user, follower FROM edges WHERE followee IN ('900000001', '900000002', 'nobody')
