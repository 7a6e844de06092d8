WITH tracked AS (
    SELECT session_id, count(*) AS events, sum(price) AS listed
    FROM (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase')
    LEFT JOIN shop_products USING (product_id)
    GROUP BY ALL
), booked AS (
    SELECT session_id, count(*) AS bookings, sum(revenue) AS paid FROM shop_orders GROUP BY ALL
)
SELECT session_id, coalesce(events, 0) AS purchases, coalesce(bookings, 0) AS orders,
    coalesce(listed, 0)::DECIMAL(20, 2) AS list_value, coalesce(paid, 0)::DECIMAL(20, 2) AS revenue,
    CASE sign(purchases - orders)
        WHEN 1 THEN 'missing_order' WHEN -1 THEN 'missing_event' ELSE 'amount_differs'
    END AS finding
FROM tracked FULL JOIN booked USING (session_id)
WHERE session_id IS NOT NULL AND (purchases <> orders OR list_value <> revenue)
