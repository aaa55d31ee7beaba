-- Customers by their earlier and their present segment.
WITH moves AS (
    SELECT max(segment) FILTER (period = 'earlier') AS from_segment, max(segment) FILTER (period = 'now') AS to_segment
    FROM ${documented_segments_by_period}
    GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM moves
GROUP BY from_segment, to_segment
