WITH months AS (
    SELECT date_trunc('month', session_start)::DATE AS month, traffic_source,
        count(DISTINCT session_id) / sum(count(DISTINCT session_id)) OVER (PARTITION BY month) AS w,
        count(order_id) / count(DISTINCT session_id) AS r
    FROM shop_sessions LEFT JOIN shop_orders USING (session_id)
    WHERE session_start IS NOT NULL
    GROUP BY 1, 2
), earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM months
)
SELECT coalesce(m.month, e.month) AS month,
    coalesce(m.traffic_source, e.traffic_source) AS traffic_source,
    coalesce(m.w, 0) AS share, m.r AS rate, coalesce(e.w, 0) AS previous_share, e.r AS previous_rate,
    (share - previous_share) * coalesce((m.r + e.r) / 2, m.r, e.r) AS mix_effect,
    coalesce((m.r - e.r) * (m.w + e.w) / 2, 0) AS rate_effect
FROM months m
FULL JOIN earlier e ON e.month = m.month AND e.traffic_source IS NOT DISTINCT FROM m.traffic_source
WHERE coalesce(m.month, e.month) IN (SELECT month FROM months INTERSECT SELECT month FROM earlier)
