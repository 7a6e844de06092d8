SELECT p.event_id, p.session_id, p.user_id, p.product_id, p.event_timestamp,
    CASE
        WHEN p.session_id IS NULL THEN 'no_session'
        WHEN count(f.event_id) = 0 THEN 'no_form'
        WHEN p.event_timestamp IS NULL OR count(f.event_timestamp) < count(*) THEN 'time_unknown'
        ELSE 'form_after_purchase'
    END AS finding
FROM shop_events p
LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'ffl_submitted') f
    ON f.session_id = p.session_id AND f.product_id = p.product_id
WHERE p.event_type = 'purchase'
    AND p.product_id IN (SELECT product_id FROM shop_products WHERE requires_ffl)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (f.event_timestamp <= p.event_timestamp) = 0
