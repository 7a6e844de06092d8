WITH keys(table_name, key_id, key_name, n_rows, n_versions) AS (
    SELECT 'experiment_assignments', user_id, experiment_name, count(*), count(DISTINCT t)
    FROM experiment_assignments t GROUP BY ALL
    UNION ALL
    SELECT 'shop_users', user_id, NULL, count(*), count(DISTINCT t) FROM shop_users t GROUP BY ALL
    UNION ALL
    SELECT 'user_feed', user_id, NULL, count(*), count(DISTINCT t) FROM user_feed t GROUP BY ALL
    UNION ALL
    SELECT 'shop_products', product_id, NULL, count(*), count(DISTINCT t) FROM shop_products t GROUP BY ALL
    UNION ALL
    SELECT 'catalog_feed', product_id, NULL, count(*), count(DISTINCT t) FROM catalog_feed t GROUP BY ALL
    UNION ALL
    SELECT 'shop_sessions', session_id, NULL, count(*), count(DISTINCT t) FROM shop_sessions t GROUP BY ALL
    UNION ALL
    SELECT 'shop_events', event_id, NULL, count(*), count(DISTINCT t) FROM shop_events t GROUP BY ALL
    UNION ALL
    SELECT 'shop_orders', order_id, NULL, count(*), count(DISTINCT t) FROM shop_orders t GROUP BY ALL
    UNION ALL
    SELECT 'order_feed', order_id, NULL, count(*), count(DISTINCT t) FROM order_feed t GROUP BY ALL
)
SELECT * FROM keys WHERE n_rows > 1 OR key_id IS NULL
