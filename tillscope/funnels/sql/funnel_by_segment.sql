SELECT state, product_type,
    count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND requires_ffl) AS firearm_adds,
    count(DISTINCT session_id) FILTER (event_type = 'ffl_submitted') AS ffl,
    count(DISTINCT session_id) FILTER (event_type = 'purchase' AND requires_ffl) AS firearm_purchases,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases,
    adds / nullif(views, 0) AS add_rate,
    firearm_adds / nullif(views, 0) AS firearm_add_rate,
    ffl / nullif(firearm_adds, 0) AS ffl_rate,
    firearm_purchases / nullif(ffl, 0) AS firearm_purchase_rate,
    purchases / nullif(adds, 0) AS purchase_rate
FROM shop_events JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
GROUP BY state, product_type
