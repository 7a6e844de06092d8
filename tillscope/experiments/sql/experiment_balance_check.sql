WITH segments AS (
    SELECT user_id, 'state' AS dimension, state AS segment FROM shop_users
    UNION ALL SELECT user_id, 'device_type', device_type FROM shop_users
    UNION ALL SELECT user_id, 'acquisition_channel', acquisition_channel FROM shop_users
), counts AS (
    SELECT experiment_name, dimension, segment,
        count(*) FILTER (variant = 'control') AS c, count(*) FILTER (variant = 'treatment') AS t,
        nullif(sum(c) OVER (PARTITION BY experiment_name, dimension), 0) AS nc,
        nullif(sum(t) OVER (PARTITION BY experiment_name, dimension), 0) AS nt
    FROM experiment_assignments JOIN segments USING (user_id)
    WHERE variant IN ('control', 'treatment')
    GROUP BY 1, 2, 3
), tested AS (
    SELECT *, (c + t) / (nc + nt) AS q,
        (t / nt - c / nc) / nullif(sqrt(q * (1 - q) * (1 / nc + 1 / nt)), 0) AS z_stat
    FROM counts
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
SELECT experiment_name, dimension, segment, c / nc AS control_share, t / nt AS treatment_share,
    p_value,
    CASE WHEN p_value IS NOT NULL
        THEN min(p_scaled) OVER (PARTITION BY experiment_name ORDER BY p_value DESC)
    END AS q_value,
    coalesce(q_value < 0.05, false) AS imbalanced
FROM scaled
