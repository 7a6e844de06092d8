SELECT DISTINCT *, CASE
    WHEN event_timestamp IS NULL OR event_timestamp > received_at THEN 'bad_time'
    WHEN received_at > event_timestamp + INTERVAL 24 HOUR THEN 'late'
    ELSE 'on_time'
END AS lane
FROM shop_events
