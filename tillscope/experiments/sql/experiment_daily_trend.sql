WITH daily AS (
    SELECT experiment_name, session_start::DATE AS session_date,
        count(DISTINCT s.session_id) FILTER (variant = 'control') AS control_sessions,
        count(DISTINCT order_id) FILTER (variant = 'control') AS control_orders,
        count(DISTINCT s.session_id) FILTER (variant = 'treatment') AS treatment_sessions,
        count(DISTINCT order_id) FILTER (variant = 'treatment') AS treatment_orders
    FROM experiment_assignments a
    JOIN shop_sessions s ON s.user_id = a.user_id AND s.session_start >= a.assignment_date
    LEFT JOIN shop_orders o ON o.session_id = s.session_id
    WHERE variant IN ('control', 'treatment')
    GROUP BY ALL
), arms AS (
    SELECT d.experiment_name, d.session_date,
        sum(e.control_sessions)::BIGINT AS control_sessions,
        sum(e.control_orders)::BIGINT AS control_orders,
        sum(e.treatment_sessions)::BIGINT AS treatment_sessions,
        sum(e.treatment_orders)::BIGINT AS treatment_orders
    FROM daily d
    JOIN daily e ON e.experiment_name = d.experiment_name AND e.session_date <= d.session_date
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
)
SELECT experiment_name, session_date,
    control_sessions, control_orders, treatment_sessions, treatment_orders, lift, p_value
FROM with_p
