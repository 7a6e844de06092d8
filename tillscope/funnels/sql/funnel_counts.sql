SELECT
    count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases
FROM shop_events
