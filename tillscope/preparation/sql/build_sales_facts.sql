WITH changes AS (
    SELECT feed_id, product_id, changed_at,
        try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
        try_cast(cost::VARCHAR AS DECIMAL(10, 2)) AS cost
    FROM catalog_feed f
    WHERE f.price BETWEEN 0 AND 99999999.99 AND f.cost BETWEEN 0 AND 99999999.99
), sales AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, e.product_id, event_timestamp, feed_id,
        coalesce(c.price, p.price) AS price, coalesce(c.cost, p.cost) AS cost
    FROM shop_events e
    LEFT JOIN shop_products p USING (product_id)
    LEFT JOIN changes c ON c.product_id = e.product_id AND changed_at <= event_timestamp
    WHERE event_type = 'purchase'
    ORDER BY changed_at DESC, feed_id DESC
)
SELECT *, price - cost AS margin FROM sales
