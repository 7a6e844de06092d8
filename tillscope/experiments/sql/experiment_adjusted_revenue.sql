WITH units AS (
    SELECT experiment_name, variant, a.user_id,
        coalesce(sum(revenue) FILTER (order_timestamp::DATE - assignment_date BETWEEN -28 AND -1), 0) AS x,
        coalesce(sum(revenue) FILTER (order_timestamp::DATE - assignment_date BETWEEN 0 AND 27), 0) AS y
    FROM experiment_assignments a
    LEFT JOIN shop_orders USING (user_id)
    WHERE variant IN ('control', 'treatment') AND assignment_date IS NOT NULL
    GROUP BY ALL
), slopes AS (
    SELECT experiment_name, if(min(x) < max(x), covar_pop(x, y) / var_pop(x), 0) AS theta
    FROM units
    GROUP BY ALL
), arms AS (
    SELECT experiment_name, variant, theta, count(*) AS n, avg(y) AS raw,
        avg(y - theta * x) AS adjusted, var_samp(y - theta * x) AS v
    FROM units JOIN slopes USING (experiment_name)
    GROUP BY ALL
)
SELECT e.experiment_name, coalesce(c.n, 0) AS control_users, coalesce(t.n, 0) AS treatment_users,
    coalesce(c.theta, t.theta, 0) AS theta, t.raw - c.raw AS raw_effect,
    t.adjusted - c.adjusted AS effect, sqrt(t.v / t.n + c.v / c.n) AS std_error
FROM (SELECT DISTINCT experiment_name FROM experiment_assignments) e
LEFT JOIN arms c ON c.experiment_name = e.experiment_name AND c.variant = 'control'
LEFT JOIN arms t ON t.experiment_name = e.experiment_name AND t.variant = 'treatment'
