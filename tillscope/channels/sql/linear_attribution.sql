WITH shares AS (
    SELECT traffic_source, revenue, 1 / count(*) OVER (PARTITION BY order_id) AS share
    FROM shop_orders o
    LEFT JOIN (SELECT * FROM shop_sessions WHERE traffic_source IS NOT NULL) s
        ON s.user_id = o.user_id
        AND session_start BETWEEN order_timestamp - INTERVAL 720 HOUR AND order_timestamp
)
SELECT traffic_source, sum(share) AS credited_orders,
    sum(share * coalesce(revenue, 0)) AS credited_revenue
FROM shares
GROUP BY ALL
