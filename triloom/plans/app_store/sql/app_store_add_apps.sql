WITH lines AS (
    SELECT feed, if(feed LIKE 'pricing%', f[2], f[1]) AS app_id, f[1] AS plan_id
    FROM ({{valid_lines}})
    WHERE feed IN (
        'apps', 'apps_categories', 'key_benefits', 'pricing_plans', 'pricing_plan_features'
    ) AND app_id IS NOT NULL
),
plans AS (SELECT * FROM lines WHERE feed = 'pricing_plans'),
judged AS (
    SELECT
        *,
        feed = 'pricing_plans' AND (
            plan_id IS NULL
            OR plan_id IN (SELECT id FROM pricing_plans)
            OR count(*) OVER (PARTITION BY feed, plan_id) > 1
        ) AS bad_plan,
        feed = 'pricing_plan_features' AND plan_id IS NOT NULL AND NOT EXISTS (
            FROM plans WHERE plans.app_id = lines.app_id AND plans.plan_id = lines.plan_id
        ) AS unknown_plan
    FROM lines
)
SELECT
    app_id,
    CASE
        WHEN count(*) FILTER (feed = 'apps') = 0 THEN 'no_app'
        WHEN count(*) FILTER (feed = 'apps') > 1 OR app_id IN (SELECT id FROM apps)
            THEN 'duplicate_app'
        WHEN bool_or(bad_plan) THEN 'bad_plan_key'
        WHEN bool_or(unknown_plan) THEN 'unknown_plan'
        ELSE 'inserted'
    END AS outcome,
    count(*) FILTER (feed = 'apps') AS app_rows,
    count(*) FILTER (feed = 'apps_categories') AS category_rows,
    count(*) FILTER (feed = 'key_benefits') AS benefit_rows,
    count(*) FILTER (feed = 'pricing_plans') AS plan_rows,
    count(*) FILTER (feed = 'pricing_plan_features') AS feature_rows
FROM judged
GROUP BY app_id
