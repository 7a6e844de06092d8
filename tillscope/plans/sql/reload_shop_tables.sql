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
), verdicts(table_name, is_too_long, is_orphan) AS (
    SELECT 'shop_users', too_long, orphan FROM users
    UNION ALL SELECT 'shop_products', too_long, orphan FROM products
    UNION ALL SELECT 'experiment_assignments', too_long, orphan FROM assignments
    UNION ALL SELECT 'shop_sessions', too_long, orphan FROM sessions
    UNION ALL SELECT 'shop_events', too_long, orphan FROM events
    UNION ALL SELECT 'shop_orders', too_long, orphan FROM orders
), inputs(table_name, rows_in) AS (
    SELECT 'shop_users', count(*) FROM shop_users
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
    UNION ALL SELECT 'shop_sessions', count(*) FROM shop_sessions
    UNION ALL SELECT 'shop_events', count(*) FROM shop_events
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
)
SELECT table_name, rows_in, rows_in - count(is_too_long) AS copies,
    count(*) FILTER (is_too_long) AS too_long,
    count(*) FILTER (NOT is_too_long AND is_orphan) AS orphaned,
    count(*) FILTER (NOT is_too_long AND NOT is_orphan) AS loaded
FROM inputs LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, rows_in
