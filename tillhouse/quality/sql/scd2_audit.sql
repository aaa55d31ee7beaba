-- Members without exactly one open version, or with overlapping versions.
SELECT dimension, member, count(*) AS versions, count(*) FILTER (is_current) AS open_versions,
    count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlap_count,
    count(*) FILTER (end_date < next_start) AS gap_count
FROM (
    SELECT *,
        lead(start_date) OVER (PARTITION BY dimension, member ORDER BY start_date, surrogate_key) AS next_start
    FROM ${stored_versions}
)
GROUP BY dimension, member
HAVING open_versions <> 1 OR overlap_count > 0
