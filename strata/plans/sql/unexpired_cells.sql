-- Stored cells whose own time-to-live has not run out; repeats stay.
SELECT * FROM wide_cells WHERE ttl_ms IS NULL OR ts + ttl_ms >= 1774742400000
