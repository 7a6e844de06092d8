WITH activity AS (
    SELECT user_id, count(session_id) AS sessions, count(DISTINCT session_start::DATE) AS active_days,
        first(traffic_source ORDER BY session_start, session_id) FILTER (session_start IS NOT NULL)
            AS first_source
    FROM shop_users LEFT JOIN shop_sessions USING (user_id)
    GROUP BY ALL
), booked AS (
    SELECT user_id, count(order_id) AS orders, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
        min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
    FROM shop_users LEFT JOIN shop_orders USING (user_id)
    GROUP BY ALL
)
SELECT user_id, acquisition_channel, signup_date, sessions, active_days, first_source,
    orders, revenue, first_order_at, last_order_at,
    (first_order_at::DATE - signup_date)::INTEGER AS days_to_first_order
FROM shop_users JOIN activity USING (user_id) JOIN booked USING (user_id)
