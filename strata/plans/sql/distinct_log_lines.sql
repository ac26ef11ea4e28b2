-- One row per distinct raw line: first line id, first arrival and number of copies.
SELECT min(line_id) AS line_id, line, min(received_at) AS first_received_at, count(*) AS copies
FROM app_log_lines GROUP BY line
