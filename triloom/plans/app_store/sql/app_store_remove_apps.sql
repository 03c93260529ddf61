WITH store (table_name, app_id) AS (
    SELECT 'apps', id FROM apps
    UNION ALL SELECT 'pricing_plans', app_id FROM pricing_plans
    UNION ALL SELECT kind, app_id FROM app_details WHERE kind NOT IN ('apps', 'pricing_plans')
),
judged AS (
    SELECT
        table_name,
        (app_id IN (SELECT id FROM apps WHERE developer = 'Brindlequay Labs')) IS TRUE AS goes
    FROM store
),
tables (table_name) AS (
    VALUES ('apps'), ('pricing_plans'), ('apps_categories'), ('key_benefits'),
        ('pricing_plan_features')
)
SELECT
    table_name, count(*) FILTER (goes) AS deleted_rows, count(*) FILTER (NOT goes) AS remaining_rows
FROM tables
LEFT JOIN judged USING (table_name)
GROUP BY table_name
