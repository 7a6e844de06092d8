WITH unmatched(table_name, column_name, row_id, experiment_name, missing_id) AS (
    SELECT 'experiment_assignments', 'user_id', user_id, experiment_name, user_id
    FROM experiment_assignments ANTI JOIN shop_users USING (user_id)
    UNION
    SELECT 'shop_sessions', 'user_id', session_id, NULL, user_id
    FROM shop_sessions ANTI JOIN shop_users USING (user_id)
    UNION
    SELECT 'shop_events', 'user_id', event_id, NULL, user_id
    FROM shop_events ANTI JOIN shop_users USING (user_id)
    UNION
    SELECT 'shop_events', 'session_id', event_id, NULL, session_id
    FROM shop_events ANTI JOIN shop_sessions USING (session_id)
    UNION
    SELECT 'shop_events', 'product_id', event_id, NULL, product_id
    FROM shop_events ANTI JOIN shop_products USING (product_id)
    UNION
    SELECT 'shop_orders', 'user_id', order_id, NULL, user_id
    FROM shop_orders ANTI JOIN shop_users USING (user_id)
    UNION
    SELECT 'shop_orders', 'session_id', order_id, NULL, session_id
    FROM shop_orders ANTI JOIN shop_sessions USING (session_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
