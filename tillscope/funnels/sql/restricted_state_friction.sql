WITH units AS (
    SELECT product_type, coalesce(state IN ('CA', 'WA', 'NY'), false) AS restricted,
        bool_or(event_type = 'view_product') AS viewed,
        bool_or(event_type = 'add_to_cart') AS added,
        bool_or(event_type = 'purchase') AS purchased
    FROM shop_events JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
    WHERE session_id IS NOT NULL
    GROUP BY session_id, user_id, product_id, product_type, state
), trials AS (
    SELECT product_type, restricted, 'add' AS step, added AS success FROM units WHERE viewed
    UNION ALL
    SELECT product_type, restricted, 'purchase', purchased FROM units WHERE viewed AND added
), counts AS (
    SELECT product_type, step,
        count(*) FILTER (restricted) AS restricted_trials,
        count(*) FILTER (restricted AND success) AS restricted_successes,
        count(*) FILTER (NOT restricted) AS other_trials,
        count(*) FILTER (NOT restricted AND success) AS other_successes,
        avg(success::INTEGER) FILTER (restricted) AS r,
        avg(success::INTEGER) FILTER (NOT restricted) AS o,
        avg(success::INTEGER) AS q
    FROM trials
    GROUP BY ALL
)
SELECT * EXCLUDE (r, o, q), r / nullif(o, 0) AS rate_ratio,
    (r - o) / nullif(sqrt(
        q * (1 - q) * (1 / nullif(restricted_trials, 0) + 1 / nullif(other_trials, 0))
    ), 0) AS z_stat
FROM counts
