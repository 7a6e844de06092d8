SELECT session_id, user_id, product_id, state, product_type, price
FROM kiosk_visits JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
