SELECT pricing_plan_id, features.app_id, count(*) AS feature_rows, plans.app_id AS plan_app_id
FROM app_details features
JOIN pricing_plans plans ON plans.id = pricing_plan_id AND plans.app_id <> features.app_id
WHERE kind = 'pricing_plan_features'
GROUP BY ALL
