-- The documented customer segments of all lines.
SELECT * EXCLUDE (period) FROM ${documented_segments_by_period} WHERE period = 'now'
