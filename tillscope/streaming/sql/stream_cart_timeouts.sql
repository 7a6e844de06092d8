WITH usable AS (
    SELECT *
    FROM shop_events
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL
        AND received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR
)
SELECT DISTINCT event_id, session_id, user_id, product_id,
    event_timestamp + INTERVAL 30 MINUTE AS due_at
FROM usable a
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1
    FROM usable s
    WHERE s.event_type IN ('purchase', 'remove_from_cart')
        AND s.session_id = a.session_id AND s.product_id = a.product_id
        AND s.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 30 MINUTE
)
