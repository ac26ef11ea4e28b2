-- Per user, the ten accounts that most accounts they follow also follow, without those already followed.
WITH edges AS (
  SELECT follower, followee FROM feed_follows WHERE follower <> followee
  GROUP BY follower, followee HAVING arg_max(action, (ts, action_id)) = 'follow'
),
shared AS (
  SELECT a.follower AS user, b.followee AS candidate, count(*) AS shared
  FROM edges a JOIN edges b ON b.follower = a.followee WHERE b.followee <> a.follower GROUP BY ALL
),
ranked AS (
  SELECT user, CAST(row_number() OVER (PARTITION BY user ORDER BY shared DESC, candidate) AS INTEGER) AS rank, candidate, shared
  FROM shared ANTI JOIN edges ON edges.follower = user AND edges.followee = candidate
)
SELECT * FROM ranked WHERE rank <= 10
