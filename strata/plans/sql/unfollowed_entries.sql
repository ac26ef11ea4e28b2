-- Inbox entries removed by the batch's unfollows of edges present before it.
WITH before_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action
  FROM feed_follows WHERE ts < 1774137600000 GROUP BY follower, followee
),
before AS (SELECT follower, followee FROM before_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts
  FROM feed_posts GROUP BY author, ts
)
, gone AS (
  SELECT DISTINCT b.follower, b.followee FROM before b
  JOIN feed_follows f ON f.follower = b.follower AND f.followee = b.followee
  WHERE f.ts >= 1774137600000 AND f.action = 'unfollow'
),
capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS rn
           FROM posts WHERE ts < 1774137600000) WHERE rn <= 1000)
SELECT g.follower AS user, g.followee AS author, c.ts, c.post_id FROM gone g JOIN capped c ON c.author = g.followee
