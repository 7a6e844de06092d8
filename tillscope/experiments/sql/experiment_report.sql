WITH arms AS (
    SELECT
        count(DISTINCT s.session_id) FILTER (variant = 'control') AS control_sessions,
        count(DISTINCT order_id) FILTER (variant = 'control') AS control_orders,
        count(DISTINCT s.session_id) FILTER (variant = 'treatment') AS treatment_sessions,
        count(DISTINCT order_id) FILTER (variant = 'treatment') AS treatment_orders
    FROM experiment_assignments
    JOIN shop_sessions s USING (user_id)
    LEFT JOIN shop_orders USING (session_id)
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
SELECT control_sessions, control_orders, control_rate,
    treatment_sessions, treatment_orders, treatment_rate,
    lift, z_stat, p_value, coalesce(p_value < 0.05, false) AS significant
FROM with_p
