WITH counts AS (
    SELECT experiment_name, variant, count(DISTINCT s.session_id) AS n, count(order_id) AS x
    FROM experiment_assignments a
    LEFT JOIN shop_sessions s ON s.user_id = a.user_id AND s.session_start >= a.assignment_date
    LEFT JOIN shop_orders o ON o.session_id = s.session_id
    GROUP BY ALL
), arms AS (
    SELECT t.experiment_name, t.variant,
        coalesce(c.n, 0) AS control_sessions, coalesce(c.x, 0) AS control_orders,
        t.n AS treatment_sessions, t.x AS treatment_orders
    FROM counts t
    LEFT JOIN counts c ON c.experiment_name = t.experiment_name AND c.variant = 'control'
    WHERE t.variant IN ('treatment', 'treatment_b')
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
    SELECT *,
        CASE WHEN control_rate <= 1 AND treatment_rate <= 1 THEN 1.959964 * sqrt(
            treatment_rate * (1 - treatment_rate) / treatment_sessions
            + control_rate * (1 - control_rate) / control_sessions
        ) END AS margin,
        p_value * count(p_value) OVER (PARTITION BY experiment_name ORDER BY p_value DESC) AS p_scaled
    FROM with_p
)
SELECT experiment_name, variant,
    control_sessions, control_orders, treatment_sessions, treatment_orders, lift,
    treatment_rate - control_rate - margin AS ci_low,
    treatment_rate - control_rate + margin AS ci_high,
    p_value,
    CASE WHEN p_value IS NOT NULL
        THEN least(1, max(p_scaled) OVER (PARTITION BY experiment_name ORDER BY p_value))
    END AS p_holm
FROM scaled
