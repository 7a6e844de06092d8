WITH waits AS (
    SELECT o.revenue, o.order_timestamp::DATE AS opened_on,
        (SELECT min(greatest(f.changed_at, o.order_timestamp))::DATE
         FROM order_feed f
         WHERE f.order_id = o.order_id AND f.changed_at IS NOT NULL
            AND f.order_status IN ('completed', 'cancelled', 'refunded')) AS closed_on
    FROM shop_orders o
    WHERE o.order_status = 'pending_ffl' AND o.order_timestamp IS NOT NULL
), days AS (
    SELECT unnest(generate_series(
        min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM waits
)
SELECT backlog_date,
    count(*) FILTER (opened_on = backlog_date) AS opened,
    count(*) FILTER (closed_on = backlog_date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > backlog_date) AS waiting,
    coalesce(sum(revenue) FILTER (closed_on IS NULL OR closed_on > backlog_date), 0)::DECIMAL(20, 2)
        AS waiting_revenue
FROM days JOIN waits ON opened_on <= backlog_date
GROUP BY backlog_date
