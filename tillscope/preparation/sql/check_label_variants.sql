WITH labels(table_name, column_name, label) AS (
    SELECT 'shop_users', 'state', state FROM shop_users
    UNION ALL
    SELECT 'shop_users', 'device_type', device_type FROM shop_users
    UNION ALL
    SELECT 'shop_users', 'acquisition_channel', acquisition_channel FROM shop_users
    UNION ALL
    SELECT 'shop_products', 'product_type', product_type FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'caliber', caliber FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'manufacturer', manufacturer FROM shop_products
    UNION ALL
    SELECT 'experiment_assignments', 'experiment_name', experiment_name FROM experiment_assignments
    UNION ALL
    SELECT 'experiment_assignments', 'variant', variant FROM experiment_assignments
    UNION ALL
    SELECT 'shop_sessions', 'traffic_source', traffic_source FROM shop_sessions
    UNION ALL
    SELECT 'shop_sessions', 'device_type', device_type FROM shop_sessions
    UNION ALL
    SELECT 'shop_events', 'event_type', event_type FROM shop_events
    UNION ALL
    SELECT 'shop_orders', 'order_status', order_status FROM shop_orders
), counts AS (
    SELECT *, count(*) AS n_rows FROM labels GROUP BY ALL
)
SELECT a.*, first(b.label ORDER BY b.n_rows DESC, b.label) AS usual_label
FROM counts a
JOIN counts b ON b.table_name = a.table_name AND b.column_name = a.column_name
    AND lower(trim(b.label, ' ')) = lower(trim(a.label, ' '))
GROUP BY ALL
HAVING usual_label <> a.label
