-- Every record of both topics once, identified by topic, partition and offset.
SELECT DISTINCT topic, "partition", "offset", "key", "value", ts FROM topic_records
WHERE topic IN ('topic_start', 'topic_event')
