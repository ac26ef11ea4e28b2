-- Raw lines that arrived on or after 2026-03-03 (UTC), with their arrival day.
SELECT line_id, CAST(make_timestamptz(epoch_us(received_at)) AT TIME ZONE 'UTC' AS DATE) AS dt, line
FROM app_log_lines
WHERE CAST(make_timestamptz(epoch_us(received_at)) AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-03'
