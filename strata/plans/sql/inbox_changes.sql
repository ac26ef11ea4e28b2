-- Inbox entries that the last day, from 2026-03-28 on, added or removed.
WITH times AS (SELECT unnest([1774655999999, 9223372036854775807]) AS until),
edges AS (
  SELECT until, follower, followee FROM times JOIN feed_follows ON ts <= until
  GROUP BY until, follower, followee HAVING arg_max(action, (ts, action_id)) = 'follow'
),
posts AS (
  SELECT until, author, ts, row_number() OVER (PARTITION BY until, author ORDER BY ts DESC) AS n
  FROM times JOIN (SELECT DISTINCT author, ts FROM feed_posts) ON ts <= until
),
inboxes AS (SELECT e.until, e.follower AS user, p.author, p.ts FROM edges e JOIN posts p ON p.until = e.until AND p.author = e.followee WHERE n <= 1000)
SELECT user, author, ts, author || '_' || CAST(ts AS VARCHAR) AS post_id,
       CASE WHEN max(until) = 1774655999999 THEN 'removed' ELSE 'added' END AS change
FROM inboxes GROUP BY user, author, ts HAVING count(*) = 1
