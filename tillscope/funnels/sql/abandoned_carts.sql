WITH purchases AS (
    SELECT * FROM shop_events WHERE event_type = 'purchase'
), carts AS (
    SELECT session_id, product_id, user_id, event_timestamp AS added_at
    FROM shop_events ANTI JOIN purchases USING (session_id, product_id)
    WHERE event_type = 'add_to_cart'
        AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY added_at, event_id) = 1
)
SELECT *, (
    SELECT min(event_timestamp)
    FROM purchases p
    WHERE p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.session_id IS DISTINCT FROM c.session_id
        AND p.event_timestamp BETWEEN c.added_at AND c.added_at + INTERVAL 168 HOUR
) AS recovered_at
FROM carts c
