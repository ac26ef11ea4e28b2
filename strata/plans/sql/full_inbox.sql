-- Every user's inbox: each followed author's newest 1,000 posts.
WITH edges_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action, max(ts) AS since
  FROM feed_follows GROUP BY follower, followee
),
edges AS (SELECT follower, followee, since FROM edges_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts, max(content) AS content
  FROM feed_posts GROUP BY author, ts
)
, capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS rn FROM posts) WHERE rn <= 1000)
SELECT e.follower AS user, e.followee AS author, c.ts, c.post_id FROM edges e JOIN capped c ON c.author = e.followee
