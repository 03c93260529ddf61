WITH lines AS ({{valid_lines}})
SELECT
    app.line_id AS app_line_id,
    plan.line_id AS plan_line_id,
    app.f[1] AS app_id,
    app.f[3] AS app_title,
    plan.f[1] AS plan_id,
    plan.decimals[4] AS price
FROM lines app
JOIN lines plan ON plan.f[2] = app.f[1]
WHERE app.feed = 'apps' AND plan.feed = 'pricing_plans'
