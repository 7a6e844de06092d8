WITH steps AS (
    SELECT DISTINCT user_id, product_id, event_type, event_timestamp AS t
    FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT v.product_id, count(DISTINCT v.user_id) AS viewers,
    count(DISTINCT a.user_id) AS adders, count(DISTINCT p.user_id) AS buyers
FROM (SELECT * FROM steps WHERE event_type = 'view_product') v
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'add_to_cart') a
    ON a.user_id = v.user_id AND a.product_id = v.product_id
    AND a.t BETWEEN v.t AND v.t + INTERVAL 168 HOUR
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'purchase') p
    ON p.user_id = a.user_id AND p.product_id = a.product_id
    AND p.t BETWEEN a.t AND v.t + INTERVAL 168 HOUR
GROUP BY v.product_id
