WITH numbers (table_name, number) AS (
    SELECT 'apps', rating FROM apps
    UNION ALL SELECT 'pricing_plans', price FROM pricing_plans
    UNION ALL SELECT kind, NULL FROM app_details WHERE kind NOT IN ('apps', 'pricing_plans')
),
tables (table_name) AS (
    VALUES ('apps'), ('pricing_plans'), ('apps_categories'), ('key_benefits'),
        ('pricing_plan_features')
)
SELECT
    tables.table_name,
    count(numbers.table_name) AS source_rows,
    count(*) FILTER (NOT isfinite(number)) AS blanked_rows,
    count(numbers.table_name) AS database_rows
FROM tables
LEFT JOIN numbers ON numbers.table_name = tables.table_name
GROUP BY tables.table_name
