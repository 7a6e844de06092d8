SELECT grouping(state) = 0 AS by_state, grouping(acquisition_channel) = 0 AS by_channel,
    grouping(product_type) = 0 AS by_type, state, acquisition_channel, product_type,
    count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases
FROM shop_events JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
GROUP BY CUBE (state, acquisition_channel, product_type)
