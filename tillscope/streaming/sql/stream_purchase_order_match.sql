SELECT event_id, e.session_id, event_timestamp, order_id, revenue
FROM shop_events e
LEFT JOIN shop_orders o ON o.session_id = e.session_id
    AND order_timestamp BETWEEN event_timestamp - INTERVAL 10 MINUTE
        AND event_timestamp + INTERVAL 10 MINUTE
WHERE event_type = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY abs(epoch_us(order_timestamp) - epoch_us(event_timestamp)), order_id
) = 1
