-- Earlier posts of newly followed authors added to their new followers' inboxes.
WITH before_at AS (
  SELECT follower, followee, arg_max(action, (ts, action_id)) AS action
  FROM feed_follows WHERE ts < 1774137600000 GROUP BY follower, followee
),
before AS (SELECT follower, followee FROM before_at WHERE action = 'follow'),
posts AS (
  SELECT author || '_' || CAST(ts AS VARCHAR) AS post_id, author, ts
  FROM feed_posts GROUP BY author, ts
)
, new_edges AS (
  SELECT DISTINCT follower, followee FROM feed_follows WHERE ts >= 1774137600000 AND action = 'follow'
  EXCEPT SELECT follower, followee FROM before
),
capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS rn
           FROM posts WHERE ts < 1774137600000) WHERE rn <= 1000)
SELECT e.follower AS user, e.followee AS author, c.ts, c.post_id FROM new_edges e JOIN capped c ON c.author = e.followee
