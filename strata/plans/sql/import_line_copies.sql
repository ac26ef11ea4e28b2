-- Distinct import lines with their number of copies.
SELECT line, count(*) AS copies FROM import_lines GROUP BY line
