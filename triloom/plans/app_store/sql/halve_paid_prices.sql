WITH flagged AS (SELECT *, (price > 0 AND NOT isnan(price)) IS TRUE AS updated FROM pricing_plans)
SELECT id, app_id, title, if(updated, price / 2, price) AS price, updated FROM flagged
