-- Per day and category, the ten most watched videos and their change from the calendar day before.
WITH t AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM video_lines),
p AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS parts FROM t),
names AS (SELECT DISTINCT parts[1] AS video_id, unnest(string_split(replace(parts[4], ' ', ''), '&')) AS category FROM p WHERE len(parts) >= 9),
daily AS (
  SELECT CAST(viewed_at AS DATE) AS dt, video_id, count(*) AS views
  FROM (SELECT DISTINCT view_id, video_id, viewed_at FROM video_views) GROUP BY ALL
),
ranked AS (
  SELECT d.dt, category, CAST(row_number() OVER (PARTITION BY d.dt, category ORDER BY d.views DESC, d.video_id) AS INTEGER) AS rank,
         d.video_id, d.views, coalesce(b.views, 0) AS previous
  FROM daily d LEFT JOIN (SELECT * FROM names WHERE category <> '') n ON n.video_id = d.video_id
  LEFT JOIN daily b ON b.video_id = d.video_id AND b.dt = d.dt - 1
)
SELECT *, views - previous AS change FROM ranked WHERE rank <= 10
