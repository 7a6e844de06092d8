WITH pairs AS (
    SELECT DISTINCT session_id, product_id, state IN ('CA', 'WA', 'NY') AS restricted,
        CASE product_type
            WHEN 'handgun' THEN [0.70, 0.35, 0.25]
            WHEN 'rifle' THEN [0.65, 0.30, 0.22]
            WHEN 'ammo' THEN [0.80, 0.50, 0.45]
            ELSE [0.85, 0.55, 0.50]
        END::DOUBLE[] AS rates
    FROM shop_events
    JOIN shop_products USING (product_id)
    JOIN shop_sessions s USING (session_id)
    JOIN shop_users u ON u.user_id = s.user_id
)
SELECT session_id, product_id, rates[1] AS view_prob,
    rates[2] * if(restricted, 0.85, 1) AS add_prob,
    rates[3] * if(restricted, 0.7, 1) AS purchase_prob
FROM pairs
