-- Lines that fail the shape test, per arrival day, agent and first rule that they break.
WITH t AS (
  SELECT *, regexp_replace(line, '\|+$', '') AS s, '[\x00-\x20]*\{(?s:.*)\}[\x00-\x20]*' AS braces FROM app_log_lines
),
p AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, '|') END AS parts FROM t),
judged AS (
  SELECT CAST(received_at AS DATE) AS dt, agent,
    CASE WHEN contains(line, 'start') THEN CASE WHEN NOT regexp_full_match(line, braces) THEN 'start_body' END
         WHEN len(parts) <> 2 THEN 'parts'
         WHEN NOT regexp_full_match(parts[1], '[0-9]{13}') THEN 'server_time'
         WHEN NOT regexp_full_match(parts[2], braces) THEN 'event_body' END AS reason
  FROM p
)
SELECT dt, agent, reason, count(*) AS lines FROM judged WHERE reason IS NOT NULL GROUP BY ALL
