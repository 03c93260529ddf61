WITH feeds (feed, width, needs_id) AS (
    VALUES
        ('student', 5, false), ('class', 5, false), ('instructor', 3, false),
        ('teaches', 2, false), ('catalog', 3, false), ('apps', 8, true),
        ('apps_categories', 2, false), ('categories', 2, true), ('key_benefits', 3, false),
        ('pricing_plans', 4, true), ('pricing_plan_features', 3, false)
)
SELECT
    feed,
    CASE
        WHEN f IS NULL THEN 'bad_quoting'
        WHEN len(f) > width THEN 'too_many_fields'
        WHEN len(f) < width THEN 'too_few_fields'
        WHEN needs_id AND f[1] IS NULL THEN 'missing_id'
        WHEN feed IN ('class', 'catalog') THEN 'bad_credits'
        WHEN feed = 'pricing_plans' THEN 'bad_price'
        WHEN f[7] IS NOT NULL AND decimals[7] IS NULL THEN 'bad_rating'
        ELSE 'bad_reviews_count'
    END AS reason,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    min(line_id) AS first_line_id
FROM ({{judged_lines}})
JOIN feeds USING (feed)
WHERE NOT skipped AND (NOT valid OR needs_id AND f[1] IS NULL)
GROUP BY ALL
