WITH features AS (
    SELECT app_id, pricing_plan_id AS id, list(feature ORDER BY feature) AS features
    FROM app_details
    WHERE kind = 'pricing_plan_features' AND feature IS NOT NULL
    GROUP BY ALL
),
plans AS (
    SELECT
        app_id,
        list(struct_pack(id, title, price, features := coalesce(features, [])) ORDER BY id) AS plans
    FROM pricing_plans
    LEFT JOIN features USING (app_id, id)
    GROUP BY app_id
),
details AS (
    SELECT
        app_id,
        list(DISTINCT category_id ORDER BY category_id)
            FILTER (kind = 'apps_categories' AND category_id IS NOT NULL) AS category_ids,
        count(*) FILTER (kind = 'key_benefits') AS benefits
    FROM app_details
    GROUP BY app_id
)
SELECT
    id, title,
    coalesce(category_ids, []) AS category_ids,
    coalesce(benefits, 0) AS benefits,
    coalesce(plans, []) AS plans
FROM apps
LEFT JOIN details ON details.app_id = id
LEFT JOIN plans ON plans.app_id = id
