WITH units AS (
    SELECT experiment_name, variant, a.user_id,
        count(order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM experiment_assignments a
    LEFT JOIN shop_orders o ON o.user_id = a.user_id AND o.order_timestamp >= a.assignment_date
    GROUP BY ALL
), ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY experiment_name, revenue)::DOUBLE AS tied,
        rank() OVER (PARTITION BY experiment_name ORDER BY revenue) + (tied - 1) / 2 AS midrank
    FROM units
    WHERE variant IN ('control', 'treatment')
), sums AS (
    SELECT experiment_name,
        count(*) FILTER (variant = 'control') AS nc,
        count(*) FILTER (variant = 'treatment') AS nt,
        nc + nt AS n,
        coalesce(sum(midrank) FILTER (variant = 'treatment') - nt * (nt + 1) / 2, 0) AS u_stat,
        sum(tied * tied - 1) AS ties
    FROM (SELECT DISTINCT experiment_name FROM experiment_assignments)
    LEFT JOIN ranked USING (experiment_name)
    GROUP BY experiment_name
), tested AS (
    SELECT experiment_name, nc AS control_users, nt AS treatment_users, u_stat,
        u_stat / nullif(nt * nc, 0) AS win_share,
        (u_stat - nt * nc / 2)
            / nullif(sqrt(nt * nc / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z_stat
    FROM sums
), with_p AS (
    -- Twice the area under the normal density beyond |z|, by the midpoint rule.
    SELECT *, sqrt(2 / pi()) / 1e4
        * list_sum([exp(-pow(abs(z_stat) + (i + 0.5) / 1e4, 2) / 2) FOR i IN range(70000)]) AS p_value
    FROM tested
)
SELECT * FROM with_p
