WITH booked AS (
    SELECT acquisition_channel, order_timestamp::DATE AS order_date, revenue
    FROM shop_orders JOIN shop_users USING (user_id)
    WHERE order_timestamp IS NOT NULL
), calendar AS (
    SELECT acquisition_channel, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM booked
    ))::DATE AS order_date
    FROM (SELECT DISTINCT acquisition_channel FROM booked)
), days AS (
    SELECT c.acquisition_channel, c.order_date, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar c
    LEFT JOIN booked b ON b.order_date = c.order_date
        AND b.acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel
    GROUP BY ALL
), histories AS (
    SELECT *, list(revenue::DOUBLE) OVER (
        PARTITION BY acquisition_channel ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM days
)
SELECT acquisition_channel, order_date, revenue,
    CASE WHEN len(earlier) = 28 THEN list_avg(earlier) END AS baseline_mean,
    CASE WHEN len(earlier) = 28 THEN list_stddev_samp(earlier) END AS baseline_std,
    (revenue - baseline_mean) / nullif(baseline_std, 0) AS z_score,
    coalesce(abs(z_score) > 3, false) AS anomalous
FROM histories
