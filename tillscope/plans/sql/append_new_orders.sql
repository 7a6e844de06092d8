WITH candidates AS (
    SELECT *
    FROM order_feed ANTI JOIN shop_orders USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_id) = 1
)
SELECT * FROM shop_orders
UNION ALL
SELECT order_id, user_id, session_id, order_timestamp, order_status, shipped_to_ffl, revenue
FROM candidates
WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users))
    AND (session_id IS NULL OR session_id IN (SELECT session_id FROM shop_sessions))
