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
), funnel AS (
    SELECT
        count(DISTINCT session_id) FILTER (event_type = 'view_product') AS views,
        count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS adds,
        count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases
    FROM shop_events
), budget(acquisition_channel, cost) AS (
    VALUES ('paid_search', 2000::BIGINT), ('organic', 500), ('email', 300), ('social', 800)
), fractions(metric, pattern, top, bottom) AS (
    SELECT 'cac_' || acquisition_channel, '${}', 100 * cost::HUGEINT, count(user_id)
        FROM budget LEFT JOIN shop_users USING (acquisition_channel) GROUP BY ALL
    UNION ALL SELECT 'add_rate', '{}%', 10000 * adds, views FROM funnel
    UNION ALL SELECT 'purchase_rate', '{}%', 10000 * purchases, adds FROM funnel
    UNION ALL SELECT 'lift', '{}%',
        10000 * (treatment_orders::HUGEINT * control_sessions - control_orders * treatment_sessions),
        control_orders * treatment_sessions FROM arms
), hundredths AS (
    -- Whole-number division, with halves going to the even neighbour.
    SELECT *, abs(top) // nullif(bottom, 0) AS whole,
        sign(top) * (whole + (2 * (abs(top) - whole * bottom) + whole % 2 > bottom)::INTEGER) AS n
    FROM fractions
)
SELECT metric, format(pattern, (n::DECIMAL(30, 0) * 0.01)::VARCHAR) AS display FROM hundredths
UNION ALL
SELECT 'p_value', printf('%.4f', p_value) FROM with_p
