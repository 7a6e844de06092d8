WITH sizes AS (
    SELECT experiment_name, count(*) AS n, avg(count(*)) OVER (PARTITION BY experiment_name) AS expected
    FROM experiment_assignments
    WHERE variant IN ('control', 'treatment', 'treatment_b')
    GROUP BY experiment_name, variant
), tested AS (
    SELECT experiment_name, count(n)::INTEGER AS arms, coalesce(sum(n), 0)::BIGINT AS users,
        everyone - users AS stray_users,
        CASE WHEN arms > 1 THEN sum(pow(n - expected, 2) / expected) END AS chi_square,
        sqrt(chi_square) AS z_stat
    FROM (SELECT experiment_name, count(*) AS everyone FROM experiment_assignments GROUP BY ALL)
    LEFT JOIN sizes USING (experiment_name)
    GROUP BY experiment_name, everyone
), with_p AS (
    -- Twice the area under the normal density beyond |z|, by the midpoint rule.
    SELECT *, sqrt(2 / pi()) / 1e4
        * list_sum([exp(-pow(abs(z_stat) + (i + 0.5) / 1e4, 2) / 2) FOR i IN range(70000)]) AS p_value
    FROM tested
), tails AS (
    SELECT * EXCLUDE (z_stat) REPLACE (if(arms = 2, p_value, exp(-chi_square / 2)) AS p_value)
    FROM with_p
)
SELECT *, coalesce(p_value < 0.05, false) AS mismatch FROM tails
