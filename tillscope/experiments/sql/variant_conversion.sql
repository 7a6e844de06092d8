WITH held AS (
    SELECT DISTINCT variant, session_id
    FROM experiment_assignments JOIN shop_sessions USING (user_id)
), counted AS (
    SELECT variant, (SELECT count(*) FROM shop_orders WHERE session_id = held.session_id) AS booked
    FROM held
)
SELECT variant, count(*) AS sessions, sum(booked)::BIGINT AS orders, avg(booked) AS conversion_rate
FROM counted
GROUP BY variant
