WITH segments AS (
    SELECT user_id, 'state' AS dimension, state AS segment FROM shop_users
    UNION ALL SELECT user_id, 'device_type', device_type FROM shop_users
    UNION ALL SELECT user_id, 'acquisition_channel', acquisition_channel FROM shop_users
), arms AS (
    SELECT experiment_name, dimension, segment,
        count(DISTINCT s.session_id) FILTER (variant = 'control') AS control_sessions,
        count(DISTINCT order_id) FILTER (variant = 'control') AS control_orders,
        count(DISTINCT s.session_id) FILTER (variant = 'treatment') AS treatment_sessions,
        count(DISTINCT order_id) FILTER (variant = 'treatment') AS treatment_orders
    FROM experiment_assignments a
    JOIN segments g ON g.user_id = a.user_id
    LEFT JOIN shop_sessions s ON s.user_id = a.user_id AND s.session_start >= a.assignment_date
    LEFT JOIN shop_orders o ON o.session_id = s.session_id
    WHERE variant IN ('control', 'treatment')
    GROUP BY ALL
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
), scaled AS (
    SELECT *, p_value * count(p_value) OVER (PARTITION BY experiment_name)
        / count(p_value) OVER (PARTITION BY experiment_name ORDER BY p_value) AS p_scaled
    FROM with_p
)
SELECT experiment_name, dimension, segment,
    control_sessions, control_orders, treatment_sessions, treatment_orders, lift, p_value,
    CASE WHEN p_value IS NOT NULL
        THEN min(p_scaled) OVER (PARTITION BY experiment_name ORDER BY p_value DESC)
    END AS q_value
FROM scaled
