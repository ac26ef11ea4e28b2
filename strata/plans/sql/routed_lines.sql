-- Every raw log line with its topic: topic_start when it contains 'start', else topic_event.
SELECT line_id, CASE WHEN position('start' IN line) > 0 THEN 'topic_start' ELSE 'topic_event' END AS topic, line
FROM app_log_lines
