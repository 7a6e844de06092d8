SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
    END AS data_type,
    CASE
        WHEN column_name = 'state' THEN 10
        WHEN column_name IN ('device_type', 'caliber', 'variant') THEN 20
        WHEN column_name = 'experiment_name' THEN 100
        WHEN data_type = 'VARCHAR' THEN 50
    END AS max_length,
    ordinal_position = 1 OR column_name = 'experiment_name' AS in_primary_key,
    nullif(CASE column_name
        WHEN 'user_id' THEN 'shop_users'
        WHEN 'session_id' THEN 'shop_sessions'
        WHEN 'product_id' THEN 'shop_products'
    END, table_name) AS parent_table
FROM information_schema.columns
WHERE column_name <> 'received_at' AND table_name IN (
    'shop_users', 'shop_products', 'experiment_assignments',
    'shop_sessions', 'shop_events', 'shop_orders'
)
