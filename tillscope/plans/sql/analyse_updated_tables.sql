WITH user_changes AS (
    SELECT DISTINCT ON (user_id) * FROM user_feed
    WHERE user_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    ORDER BY changed_at DESC NULLS LAST, feed_id DESC
), order_changes AS (
    SELECT DISTINCT ON (order_id) * FROM order_feed WHERE order_id IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST, feed_id DESC
), users AS (
    SELECT false AS merged, user_id, acquisition_channel AS channel FROM shop_users
    UNION ALL SELECT true, user_id, acquisition_channel FROM shop_users ANTI JOIN user_changes USING (user_id)
    UNION ALL SELECT true, user_id, acquisition_channel FROM user_changes WHERE change_type = 'upsert'
), orders AS (
    SELECT false AS merged, order_id, user_id, session_id, revenue FROM shop_orders
    UNION ALL SELECT true, order_id, user_id, session_id, revenue
        FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL SELECT true, order_id, user_id, session_id, revenue FROM order_changes
), moments(merged) AS (VALUES (false), (true)
), arms(variant) AS (VALUES ('control'), ('treatment')
), stages(metric, event_type) AS (
    VALUES ('views', 'view_product'), ('adds', 'add_to_cart'), ('purchases', 'purchase')
), budget(channel, cost) AS (VALUES ('paid_search', 9000), ('email', 1200), ('affiliate', 700)
), channels AS (
    SELECT merged, channel, count(DISTINCT user_id)::DOUBLE AS users,
        cost / nullif(count(DISTINCT user_id), 0) AS cac,
        sum(revenue)::DOUBLE AS revenue, (sum(revenue) - cost)::DOUBLE AS profit
    FROM moments CROSS JOIN budget
    LEFT JOIN users USING (merged, channel) LEFT JOIN orders USING (merged, user_id)
    GROUP BY merged, channel, cost
), figures AS (
    SELECT merged, variant || '_rate' AS metric,
        count(order_id) / nullif(count(DISTINCT session_id), 0) AS value
    FROM moments CROSS JOIN arms
    LEFT JOIN (SELECT variant, session_id FROM experiment_assignments JOIN shop_sessions USING (user_id)
               WHERE experiment_name = 'dealer_picker') USING (variant)
    LEFT JOIN orders USING (merged, session_id) GROUP BY ALL
    UNION ALL
    SELECT merged, metric, count(DISTINCT session_id)
    FROM moments CROSS JOIN stages
    LEFT JOIN (FROM shop_events JOIN users USING (user_id) JOIN shop_products USING (product_id))
        USING (merged, event_type) GROUP BY ALL
    UNION ALL
    SELECT merged, name || '_' || channel, value
    FROM channels UNPIVOT INCLUDE NULLS (value FOR name IN (users, cac, revenue, profit))
)
SELECT metric, max(value) FILTER (NOT merged) AS value_before, max(value) FILTER (merged) AS value_after
FROM figures GROUP BY metric
