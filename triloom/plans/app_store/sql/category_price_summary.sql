WITH members AS (
    SELECT DISTINCT category_id, app_id, rating
    FROM app_details
    JOIN apps ON apps.id = app_id
    WHERE kind = 'apps_categories' AND category_id IS NOT NULL
),
of_apps AS (
    SELECT
        category_id,
        count(*) AS app_count,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
    FROM members
    GROUP BY category_id
),
of_plans AS (
    SELECT
        category_id,
        count(DISTINCT app_id) FILTER (price = 0) AS free_apps,
        count(*) FILTER (price > 0 AND isfinite(price)) AS paid_plans,
        avg(price) FILTER (price > 0 AND isfinite(price)) AS mean_paid_price
    FROM members
    LEFT JOIN pricing_plans USING (app_id)
    GROUP BY category_id
)
SELECT * FROM of_apps JOIN of_plans USING (category_id)
