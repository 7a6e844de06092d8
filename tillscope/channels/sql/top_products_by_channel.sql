WITH sales AS (
    SELECT acquisition_channel, product_id, count(*) AS purchases,
        count(DISTINCT user_id) AS buyers, sum(price)::DECIMAL(20, 2) AS list_revenue
    FROM (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase')
    JOIN shop_users USING (user_id)
    JOIN shop_products USING (product_id)
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT acquisition_channel,
    row_number() OVER (channel ORDER BY list_revenue DESC, product_id)::INTEGER AS position,
    product_id, purchases, buyers, list_revenue,
    list_revenue::DOUBLE / nullif(sum(list_revenue) OVER channel, 0) AS share
FROM sales
WINDOW channel AS (PARTITION BY acquisition_channel)
QUALIFY position <= 10
