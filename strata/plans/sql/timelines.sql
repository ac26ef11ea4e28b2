-- Each user's newest five posts of every followed author, with text.
WITH edges_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action, max(ts) AS since
  FROM feed_follows GROUP BY follower, followee
),
edges AS (SELECT follower, followee, since FROM edges_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts, max(content) AS content
  FROM feed_posts GROUP BY author, ts
)
, top AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS INTEGER) AS rank FROM posts) WHERE rank <= 5)
SELECT e.follower AS user, e.followee AS author, t.rank, t.ts, t.post_id, t.content
FROM edges e JOIN top t ON t.author = e.followee
