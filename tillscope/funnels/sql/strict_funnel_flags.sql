WITH pairs AS (
    SELECT session_id, product_id, coalesce(requires_ffl, false) AS regulated,
        list(coalesce(event_type, '')) AS types
    FROM shop_events JOIN shop_products USING (product_id)
    WHERE session_id IS NOT NULL
    GROUP BY ALL
)
SELECT session_id, product_id,
    list_contains(types, 'view_product') AS viewed,
    viewed AND list_contains(types, 'add_to_cart') AS added,
    added AND regulated AND list_contains(types, 'ffl_submitted') AS ffl_submitted,
    added AND list_contains(types, 'purchase') AND (NOT regulated OR ffl_submitted) AS purchased
FROM pairs
