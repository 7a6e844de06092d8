WITH dated AS (
    SELECT order_timestamp::DATE AS day, day - lag(day) OVER (ORDER BY day) AS gap
    FROM shop_orders WHERE order_timestamp IS NOT NULL
), period AS (
    SELECT min(day) AS log_start, max(day) AS as_of
    FROM (SELECT day, count(*) FILTER (gap > 28) OVER (ORDER BY day) AS stretch FROM dated)
    GROUP BY stretch ORDER BY count(*) DESC, stretch DESC LIMIT 1
), firsts AS (
    SELECT user_id, min(order_timestamp::DATE) AS first_order
    FROM shop_orders, period WHERE order_timestamp::DATE <= as_of GROUP BY ALL
), waits AS (
    SELECT acquisition_channel, first_order IS NOT NULL AS ordered, log_start - signup_date AS entry,
        greatest(0, coalesce(first_order, as_of) - signup_date)::INTEGER AS day
    FROM shop_users LEFT JOIN firsts USING (user_id), period
    WHERE signup_date <= as_of AND coalesce(first_order, as_of) >= log_start
), days AS (
    SELECT d.acquisition_channel, d.day, count(*) AS waiting,
        count(*) FILTER (w.ordered AND w.day = d.day) AS first_orders
    FROM (SELECT DISTINCT acquisition_channel, day FROM waits WHERE ordered) d
    JOIN waits w ON w.acquisition_channel IS NOT DISTINCT FROM d.acquisition_channel
        AND d.day BETWEEN w.entry AND w.day
    GROUP BY ALL
)
SELECT *, 1 - product(1 - first_orders / waiting)
    OVER (PARTITION BY acquisition_channel ORDER BY day) AS ordered_share
FROM days
