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
), budget(acquisition_channel, cost) AS (
    VALUES ('paid_search', 2000::BIGINT), ('organic', 500), ('email', 300), ('social', 800)
)
SELECT acquisition_channel, cost, count(order_id) AS orders,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue, (total_revenue - cost)::DECIMAL(20, 2) AS profit
FROM budget JOIN shop_users USING (acquisition_channel) LEFT JOIN current_orders USING (user_id)
GROUP BY acquisition_channel, cost
