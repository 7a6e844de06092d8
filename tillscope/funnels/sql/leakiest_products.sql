WITH carts AS (
    SELECT a.product_id, count(DISTINCT a.session_id) AS carts,
        count(DISTINCT a.session_id) FILTER (p.event_id IS NULL) AS lost_carts
    FROM shop_events a
    LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'purchase') p
        ON p.session_id = a.session_id AND p.product_id = a.product_id
    WHERE a.event_type = 'add_to_cart'
    GROUP BY ALL
)
SELECT product_type,
    row_number() OVER (PARTITION BY product_type ORDER BY lost_carts * price DESC, product_id)::INTEGER
        AS position,
    product_id, carts.carts, lost_carts, (lost_carts * price)::DECIMAL(20, 2) AS lost_value
FROM carts JOIN shop_products USING (product_id)
WHERE lost_carts * price > 0
QUALIFY position <= 10
