SELECT order_id, revenue, acquisition_channel, count(s.session_id) AS touches,
    first(traffic_source ORDER BY session_start, s.session_id) AS first_source,
    last(traffic_source ORDER BY session_start, s.session_id) AS last_source
FROM shop_orders o
LEFT JOIN shop_users u ON u.user_id = o.user_id
LEFT JOIN (SELECT * FROM shop_sessions WHERE traffic_source IS NOT NULL) s
    ON s.user_id = o.user_id
    AND session_start BETWEEN order_timestamp - INTERVAL 720 HOUR AND order_timestamp
GROUP BY ALL
