WITH orphans (child_table, child_column, missing_value) AS (
    SELECT 'pricing_plans', 'app_id', app_id FROM pricing_plans ANTI JOIN apps ON apps.id = app_id
    UNION ALL
    SELECT kind, 'app_id', app_id
    FROM app_details ANTI JOIN apps ON apps.id = app_id
    WHERE kind IN ('apps_categories', 'key_benefits', 'pricing_plan_features')
    UNION ALL
    SELECT kind, 'pricing_plan_id', pricing_plan_id
    FROM app_details ANTI JOIN pricing_plans ON pricing_plans.id = pricing_plan_id
    WHERE kind = 'pricing_plan_features'
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
