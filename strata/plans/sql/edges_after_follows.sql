-- Edges before the snapshot plus every pair followed in the batch.
WITH before_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action
  FROM feed_follows WHERE ts < 1774137600000 GROUP BY follower, followee
),
before AS (SELECT follower, followee FROM before_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts
  FROM feed_posts GROUP BY author, ts
)
SELECT follower, followee FROM before
UNION
SELECT follower, followee FROM feed_follows WHERE ts >= 1774137600000 AND action = 'follow'
