SELECT
    feed,
    file_name,
    count(*) FILTER (valid) AS loaded_rows,
    count(*) FILTER (NOT valid AND NOT skipped) AS rejected_rows,
    count(*) FILTER (skipped) AS skipped_lines,
    coalesce(sum(len(f) - list_count(f)) FILTER (valid), 0)::BIGINT AS null_fields
FROM ({{judged_lines}})
WHERE feed IN ('student', 'class', 'instructor', 'teaches')
GROUP BY feed, file_name
