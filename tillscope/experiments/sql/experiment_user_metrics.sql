WITH units AS (
    SELECT experiment_name, variant, a.user_id,
        count(order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM experiment_assignments a
    LEFT JOIN shop_orders o ON o.user_id = a.user_id AND o.order_timestamp >= a.assignment_date
    GROUP BY ALL
), metrics AS (
    SELECT experiment_name, variant, 'bought' AS metric, (orders > 0)::DOUBLE AS v FROM units
    UNION ALL SELECT experiment_name, variant, 'orders', orders FROM units
    UNION ALL SELECT experiment_name, variant, 'revenue', revenue FROM units
), tested AS (
    SELECT experiment_name, metric,
        count(*) FILTER (variant = 'control') AS control_users,
        count(*) FILTER (variant = 'treatment') AS treatment_users,
        avg(v) FILTER (variant = 'control') AS control_mean,
        avg(v) FILTER (variant = 'treatment') AS treatment_mean,
        sqrt(var_samp(v) FILTER (variant = 'control') / control_users
            + var_samp(v) FILTER (variant = 'treatment') / treatment_users) AS std_error,
        (treatment_mean - control_mean) / nullif(std_error, 0) AS z_stat
    FROM metrics
    GROUP BY experiment_name, metric
), with_p AS (
    -- Twice the area under the normal density beyond |z|, by the midpoint rule.
    SELECT *, sqrt(2 / pi()) / 1e4
        * list_sum([exp(-pow(abs(z_stat) + (i + 0.5) / 1e4, 2) / 2) FOR i IN range(70000)]) AS p_value
    FROM tested
)
SELECT * FROM with_p
