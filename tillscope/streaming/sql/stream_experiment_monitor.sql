SELECT experiment_name, variant, count(DISTINCT session_id) AS sessions,
    count(order_id) AS orders, orders / sessions AS conversion_rate
FROM experiment_assignments
JOIN shop_sessions USING (user_id)
LEFT JOIN shop_orders USING (session_id)
GROUP BY experiment_name, variant
