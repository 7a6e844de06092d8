WITH units AS (
    SELECT experiment_name, variant, a.user_id,
        count(DISTINCT s.session_id) AS n, count(order_id) AS x
    FROM experiment_assignments a
    JOIN shop_sessions s ON s.user_id = a.user_id AND s.session_start >= a.assignment_date
    LEFT JOIN shop_orders o ON o.session_id = s.session_id
    GROUP BY ALL
), totals AS (
    SELECT experiment_name, variant, count(*) AS k, sum(n) AS all_n, sum(x) AS all_x
    FROM units
    GROUP BY ALL
), arms AS (
    SELECT experiment_name, variant, k, all_x / all_n AS rate,
        k * sum(pow((x * all_n - all_x * n) / all_n, 2)) / nullif((k - 1) * pow(all_n, 2), 0) AS v
    FROM units JOIN totals USING (experiment_name, variant)
    GROUP BY experiment_name, variant, k, all_n, all_x
), tested AS (
    SELECT e.experiment_name, coalesce(c.k, 0) AS control_users, coalesce(t.k, 0) AS treatment_users,
        c.rate AS control_rate, t.rate AS treatment_rate,
        sqrt(c.v + t.v) AS std_error, (t.rate - c.rate) / nullif(std_error, 0) AS z_stat
    FROM (SELECT DISTINCT experiment_name FROM experiment_assignments) e
    LEFT JOIN arms c ON c.experiment_name = e.experiment_name AND c.variant = 'control'
    LEFT JOIN arms t ON t.experiment_name = e.experiment_name AND t.variant = 'treatment'
), with_p AS (
    -- Twice the area under the normal density beyond |z|, by the midpoint rule.
    SELECT *, sqrt(2 / pi()) / 1e4
        * list_sum([exp(-pow(abs(z_stat) + (i + 0.5) / 1e4, 2) / 2) FOR i IN range(70000)]) AS p_value
    FROM tested
)
SELECT * FROM with_p
