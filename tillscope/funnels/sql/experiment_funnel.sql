SELECT experiment_name, variant,
    count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND requires_ffl) AS firearm_adds,
    count(DISTINCT session_id) FILTER (event_type = 'ffl_submitted') AS ffl,
    count(DISTINCT session_id) FILTER (event_type = 'purchase' AND requires_ffl) AS firearm_purchases,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases,
    adds / nullif(views, 0) AS add_rate,
    ffl / nullif(firearm_adds, 0) AS ffl_rate,
    purchases / nullif(adds, 0) AS purchase_rate
FROM experiment_assignments a
LEFT JOIN (SELECT * FROM shop_events JOIN shop_products USING (product_id)) e
    ON e.user_id = a.user_id AND e.event_timestamp >= a.assignment_date
GROUP BY experiment_name, variant
