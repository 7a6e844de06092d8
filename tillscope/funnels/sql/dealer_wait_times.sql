WITH history AS (
    FROM (SELECT *, order_timestamp AS time FROM shop_orders
          UNION BY NAME SELECT *, changed_at AS time FROM order_feed)
    WHERE order_id IS NOT NULL AND time <= '2026-06-29'
), owners AS (
    SELECT DISTINCT ON (order_id) order_id, user_id FROM history ORDER BY time, feed_id NULLS FIRST
), waits AS (
    SELECT state, w.order_status, count(e.time) > 0 AS ended,
        greatest(0, epoch_us(coalesce(min(e.time), '2026-06-29')) - epoch_us(min(w.time))) AS length
    FROM history w JOIN owners o USING (order_id)
    LEFT JOIN shop_users u ON u.user_id = o.user_id
    LEFT JOIN history e ON e.order_id = w.order_id AND e.order_status <> w.order_status
        AND e.order_status IN ('completed', 'cancelled', 'refunded', 'at_dealer')
    WHERE w.order_status IN ('pending_ffl', 'at_dealer')
    GROUP BY w.order_id, state, w.order_status
), lengths AS (
    SELECT state, order_status, length, count(*) AS waits, count(*) FILTER (ended) AS ends,
        sum(count(*)) OVER (PARTITION BY state, order_status ORDER BY length DESC) AS at_risk
    FROM waits GROUP BY state, order_status, length
), curve AS (
    SELECT *, length / 3.6e9 AS hours,
        product(1 - ends / at_risk) OVER (PARTITION BY state, order_status ORDER BY length) AS survival
    FROM lengths
)
SELECT state, order_status, sum(waits)::BIGINT AS orders, sum(waits - ends)::BIGINT AS still_open,
    sum(waits * hours) / sum(waits) AS mean_hours,
    min(hours) FILTER (survival <= 0.5 + 1e-9) AS median_hours,
    min(hours) FILTER (survival <= 0.1 + 1e-9) AS p90_hours
FROM curve GROUP BY ALL
