SELECT 'students' AS table_name, count(*) AS row_count FROM students
UNION ALL SELECT 'class_rows', count(*) FROM class_rows
UNION ALL SELECT 'instructors', count(*) FROM instructors
UNION ALL SELECT 'teaches', count(*) FROM teaches
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'artworks', count(*) FROM artworks
UNION ALL SELECT 'apps', count(*) FROM apps
UNION ALL SELECT 'pricing_plans', count(*) FROM pricing_plans
UNION ALL
SELECT name, count(kind)
FROM (VALUES ('apps_categories'), ('key_benefits'), ('pricing_plan_features')) AS kinds (name)
LEFT JOIN app_details ON kind = name
GROUP BY name
