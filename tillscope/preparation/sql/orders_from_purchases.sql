SELECT DISTINCT event_id AS order_id, user_id, session_id, event_timestamp AS order_timestamp,
    if(product_type IN ('handgun', 'rifle'), 'pending_ffl', 'completed') AS order_status,
    order_status = 'pending_ffl' AS shipped_to_ffl, price AS revenue
FROM shop_events JOIN shop_products USING (product_id)
WHERE event_type = 'purchase'
