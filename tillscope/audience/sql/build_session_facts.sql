WITH activity AS (
    SELECT session_id, count(DISTINCT event_id) AS events, count(DISTINCT product_id) AS products,
        count(*) FILTER (event_type = 'view_product') > 0 AS viewed,
        count(*) FILTER (event_type = 'add_to_cart') > 0 AS added,
        count(*) FILTER (event_type = 'ffl_submitted') > 0 AS ffl_submitted,
        count(*) FILTER (event_type = 'purchase') > 0 AS purchased
    FROM shop_sessions LEFT JOIN shop_events USING (session_id)
    GROUP BY ALL
), booked AS (
    SELECT session_id, count(order_id) AS orders, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM shop_sessions LEFT JOIN shop_orders USING (session_id)
    GROUP BY ALL
)
SELECT session_id, user_id, session_start::DATE AS session_date,
    CASE WHEN session_end >= session_start
        THEN (epoch_us(session_end) - epoch_us(session_start)) / 1e6
    END AS duration_seconds,
    traffic_source, state, acquisition_channel,
    events, products, viewed, added, ffl_submitted, purchased, orders, revenue
FROM shop_sessions
LEFT JOIN shop_users USING (user_id)
JOIN activity USING (session_id)
JOIN booked USING (session_id)
