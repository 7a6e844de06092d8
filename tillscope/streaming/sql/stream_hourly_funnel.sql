SELECT date_trunc('hour', event_timestamp) AS hour_start,
    count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND requires_ffl) AS firearm_adds,
    count(DISTINCT session_id) FILTER (event_type = 'ffl_submitted') AS ffl,
    count(DISTINCT session_id) FILTER (event_type = 'purchase' AND requires_ffl) AS firearm_purchases,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases
FROM shop_events JOIN shop_products USING (product_id)
WHERE received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR
GROUP BY ALL
