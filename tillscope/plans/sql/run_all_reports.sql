WITH users AS (
    SELECT *, greatest(length(state) - 10, length(device_type) - 20, length(acquisition_channel) - 50, 0) > 0
        AS too_long, false AS orphan
    FROM shop_users
), products AS (
    SELECT *, greatest(length(product_type) - 50, length(caliber) - 20, length(manufacturer) - 50, 0) > 0
        AS too_long, false AS orphan
    FROM shop_products
), good_users AS (
    SELECT * FROM users WHERE NOT too_long
), assignments AS (
    SELECT *, greatest(length(experiment_name) - 100, length(variant) - 20, 0) > 0 AS too_long,
        user_id NOT IN (SELECT user_id FROM good_users) AS orphan
    FROM experiment_assignments
), sessions AS (
    SELECT *, greatest(length(traffic_source) - 50, length(device_type) - 20, 0) > 0 AS too_long,
        user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM good_users) AS orphan
    FROM shop_sessions
), good_sessions AS (
    SELECT * FROM sessions WHERE NOT too_long AND NOT orphan
), events AS (
    SELECT DISTINCT *, coalesce(length(event_type) > 50, false) AS too_long,
        user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM good_users)
        OR session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM good_sessions)
        OR product_id IS NOT NULL
            AND product_id NOT IN (SELECT p.product_id FROM products p WHERE NOT p.too_long) AS orphan
    FROM shop_events
), orders AS (
    SELECT *, coalesce(length(order_status) > 50, false) AS too_long,
        user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM good_users)
        OR session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM good_sessions) AS orphan
    FROM shop_orders
), arms AS (
    SELECT variant, count(DISTINCT order_id) AS x, count(DISTINCT s.session_id) AS n
    FROM (VALUES ('control'), ('treatment')) v(variant)
    LEFT JOIN (SELECT * FROM assignments WHERE NOT too_long AND NOT orphan) USING (variant)
    LEFT JOIN good_sessions s USING (user_id)
    LEFT JOIN (SELECT * FROM orders WHERE NOT too_long AND NOT orphan) USING (session_id)
    GROUP BY ALL
), funnel AS (
    SELECT
        count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
        count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
        count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases
    FROM events
    WHERE NOT too_long AND NOT orphan AND user_id IS NOT NULL AND product_id IS NOT NULL
), budget(acquisition_channel, cost) AS (
    VALUES ('paid_search', 2000::BIGINT), ('organic', 500), ('email', 300), ('social', 800)
), headlines(report, item, numerator, denominator) AS (
    SELECT 'experiment', variant, x, n FROM arms
    UNION ALL SELECT 'funnel', 'add_to_cart', adds, views FROM funnel
    UNION ALL SELECT 'funnel', 'purchase', purchases, adds FROM funnel
    UNION ALL SELECT 'channel', acquisition_channel, cost, count(user_id)
        FROM budget LEFT JOIN good_users USING (acquisition_channel) GROUP BY ALL
)
SELECT *, numerator / nullif(denominator, 0) AS value FROM headlines
