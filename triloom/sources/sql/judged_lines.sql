-- The split lines with each field also read as an integer and as a decimal, and whether they load.
WITH numbers AS (
    SELECT
        *,
        [if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), try_cast(x AS BIGINT), NULL) FOR x IN f]
            AS ints,
        [
            if(regexp_full_match(x, ' *[+-]?[0-9]+(\.[0-9]+)? *'), try_cast(x AS DOUBLE), NULL)
            FOR x IN f
        ] AS decimals
    FROM ({{split_lines}})
),
layouts (feed, width, int_at, decimal_at) AS (
    VALUES
        ('student', 5, NULL, NULL),
        ('class', 5, 4, NULL),
        ('instructor', 3, NULL, NULL),
        ('teaches', 2, NULL, NULL),
        ('catalog', 3, 3, NULL),
        ('apps', 8, 8, 7),
        ('apps_categories', 2, NULL, NULL),
        ('categories', 2, NULL, NULL),
        ('key_benefits', 3, NULL, NULL),
        ('pricing_plans', 4, NULL, 4),
        ('pricing_plan_features', 3, NULL, NULL)
)
SELECT
    numbers.*,
    NOT skipped
        AND coalesce(len(f) = width, false)
        AND (f[int_at] IS NULL OR ints[int_at] IS NOT NULL)
        AND (f[decimal_at] IS NULL OR decimals[decimal_at] IS NOT NULL) AS valid
FROM numbers
LEFT JOIN layouts USING (feed)
