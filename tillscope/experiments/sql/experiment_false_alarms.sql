WITH splits AS (
    SELECT *, if(md5(trial || ':' || user_id)[1] <= '7', 'control', 'treatment') AS variant
    FROM (
        SELECT s.user_id, count(DISTINCT session_id) AS n, count(order_id) AS x,
            unnest(range(1, 101)) AS trial
        FROM shop_sessions s LEFT JOIN shop_orders USING (session_id)
        WHERE s.user_id IS NOT NULL
        GROUP BY s.user_id
    )
), arms AS (
    SELECT trial,
        coalesce(sum(n) FILTER (variant = 'control'), 0)::BIGINT AS control_sessions,
        coalesce(sum(x) FILTER (variant = 'control'), 0)::BIGINT AS control_orders,
        coalesce(sum(n) FILTER (variant = 'treatment'), 0)::BIGINT AS treatment_sessions,
        coalesce(sum(x) FILTER (variant = 'treatment'), 0)::BIGINT AS treatment_orders
    FROM range(1, 101) trials(trial) LEFT JOIN splits USING (trial)
    GROUP BY trial
), rates AS (
    SELECT *,
        control_orders / nullif(control_sessions, 0) AS control_rate,
        treatment_orders / nullif(treatment_sessions, 0) AS treatment_rate,
        (control_orders + treatment_orders) / nullif(control_sessions + treatment_sessions, 0) AS q
    FROM arms
), tested AS (
    SELECT *,
        treatment_rate / nullif(control_rate, 0) - 1 AS lift,
        CASE WHEN control_rate <= 1 AND treatment_rate <= 1 THEN (treatment_rate - control_rate)
            / nullif(sqrt(q * (1 - q) * (1 / control_sessions + 1 / treatment_sessions)), 0)
        END AS z_stat
    FROM rates
), with_p AS (
    -- Twice the area under the normal density beyond |z|, by the midpoint rule.
    SELECT *, sqrt(2 / pi()) / 1e4
        * list_sum([exp(-pow(abs(z_stat) + (i + 0.5) / 1e4, 2) / 2) FOR i IN range(70000)]) AS p_value
    FROM tested
)
SELECT trial::INTEGER AS trial,
    control_sessions, control_orders, treatment_sessions, treatment_orders,
    z_stat, p_value, coalesce(p_value < 0.05, false) AS significant
FROM with_p
