-- Current followers, followees and self-follow flag per user.
WITH edges_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action, max(ts) AS since
  FROM feed_follows GROUP BY follower, followee
),
edges AS (SELECT follower, followee, since FROM edges_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts, max(content) AS content
  FROM feed_posts GROUP BY author, ts
)
, u AS (
  SELECT followee AS user, 1 AS fr, 0 AS fg, 0 AS s FROM edges
  UNION ALL SELECT follower, 0, 1, CASE WHEN follower = followee THEN 1 ELSE 0 END FROM edges
)
SELECT user, CAST(sum(fr) AS BIGINT) AS followers, CAST(sum(fg) AS BIGINT) AS following,
       CAST(max(s) AS INTEGER) AS follows_self FROM u GROUP BY user
