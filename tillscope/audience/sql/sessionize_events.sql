WITH gaps AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS earlier
    FROM (SELECT DISTINCT * FROM shop_events)
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (earlier IS NULL OR event_timestamp > earlier + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_number
    FROM gaps
)
SELECT user_id, visit_number, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(*) AS events, count(DISTINCT session_id) AS tracked_sessions,
    count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM numbered
GROUP BY ALL
