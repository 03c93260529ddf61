SELECT
    feed,
    written_at::DATE AS written_day,
    count(*) AS line_count,
    count(*) FILTER (line_no = 1) AS file_count,
    count(*) FILTER (landed_at > written_at + INTERVAL 24 HOURS) AS late_lines,
    max(landed_at) AS last_landed_at
FROM landing_lines
GROUP BY feed, written_day
