WITH windowed AS (
    SELECT event_id, session_id, event_type, traffic_source,
        event_timestamp::DATE + to_hours(hour(event_timestamp) // 6 * 6 - unnest([0, 6, 12, 18]))
            AS window_start
    FROM shop_events JOIN shop_sessions USING (session_id)
    WHERE received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR
)
SELECT window_start, traffic_source, count(DISTINCT event_id) AS events,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM windowed
GROUP BY ALL
