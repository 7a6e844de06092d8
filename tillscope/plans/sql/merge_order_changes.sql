WITH winners AS (
    SELECT *
    FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC
    ) = 1
), current_orders AS (
    SELECT * FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT order_id, user_id, session_id, order_timestamp, order_status, shipped_to_ffl, revenue,
    changed_at, feed_id
FROM current_orders
