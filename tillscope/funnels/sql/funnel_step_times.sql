WITH firsts AS (
    SELECT session_id, product_id, event_type, min(event_timestamp) AS t
    FROM shop_events
    GROUP BY ALL
), steps(step, from_type, to_type) AS (
    VALUES ('view_to_add', 'view_product', 'add_to_cart'),
        ('add_to_ffl', 'add_to_cart', 'ffl_submitted'),
        ('ffl_to_purchase', 'ffl_submitted', 'purchase'),
        ('add_to_purchase', 'add_to_cart', 'purchase')
), durations AS (
    SELECT product_type, step, (epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS seconds,
        cume_dist() OVER (PARTITION BY product_type, step ORDER BY seconds) AS covered
    FROM firsts a
    JOIN firsts b USING (session_id, product_id)
    JOIN shop_products USING (product_id)
    JOIN steps ON from_type = a.event_type AND to_type = b.event_type
    WHERE b.t >= a.t
)
SELECT product_type, step, count(*) AS pairs, avg(seconds) AS mean_seconds,
    min(seconds) FILTER (covered >= 0.5) AS median_seconds,
    min(seconds) FILTER (covered >= 0.9) AS p90_seconds
FROM durations
GROUP BY ALL
