WITH stages AS (
    SELECT stage, stage_order, count(DISTINCT session_id) AS sessions
    FROM (VALUES ('view_product', 1), ('add_to_cart', 2), ('purchase', 3)) s(stage, stage_order)
    LEFT JOIN shop_events ON event_type = stage
    GROUP BY ALL
), steps AS (
    SELECT *,
        sessions / nullif(first_value(sessions) OVER (ORDER BY stage_order), 0) AS share_of_first,
        sessions / nullif(lag(sessions) OVER (ORDER BY stage_order), 0) AS step_rate,
        1 - step_rate AS dropoff
    FROM stages
)
SELECT *, dropoff IS NOT NULL
    AND row_number() OVER (ORDER BY dropoff DESC NULLS LAST, stage_order) = 1 AS is_largest
FROM steps
