WITH feeds (feed, has_id) AS (
    VALUES
        ('apps', true),
        ('apps_categories', false),
        ('categories', true),
        ('key_benefits', false),
        ('pricing_plans', true),
        ('pricing_plan_features', false)
),
lines AS (
    SELECT
        feed, f, skipped,
        f[1] IS NOT NULL AND line_id = min(line_id) OVER (PARTITION BY feed, valid, f[1]) AS first,
        valid AND (first OR NOT has_id) AS loads
    FROM feeds
    LEFT JOIN ({{judged_lines}}) USING (feed)
)
SELECT
    feed,
    count(*) FILTER (loads) AS loaded_rows,
    count(*) FILTER (NOT loads AND NOT skipped) AS rejected_rows,
    coalesce(sum(len(f) - list_count(f)) FILTER (loads), 0)::BIGINT AS null_fields
FROM lines
GROUP BY feed
