WITH erased AS (
    SELECT user_id FROM (
        SELECT DISTINCT ON (user_id) user_id, change_type FROM user_feed
        WHERE user_id IS NOT NULL AND change_type IN ('upsert', 'delete')
        ORDER BY changed_at DESC NULLS LAST, feed_id DESC
    ) WHERE change_type = 'delete'
), stored AS (
    SELECT 'shop_users' AS table_name, user_id, NULL::BIGINT AS session_id FROM shop_users
    UNION ALL SELECT 'experiment_assignments', user_id, NULL FROM experiment_assignments
    UNION ALL SELECT 'shop_sessions', user_id, NULL FROM shop_sessions
    UNION ALL SELECT 'shop_events', user_id, session_id FROM (SELECT DISTINCT * FROM shop_events)
    UNION ALL SELECT 'shop_orders', user_id, session_id FROM shop_orders
), marked AS (
    SELECT *, coalesce(user_id IN (FROM erased), false) AS user_gone,
        session_id IN (SELECT session_id FROM shop_sessions JOIN erased USING (user_id)) AS session_gone
    FROM stored
), judged AS (
    SELECT *, user_gone AND table_name <> 'shop_orders' AS goes FROM marked
)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS removed,
    count(*) FILTER (NOT goes AND (user_gone OR session_gone)) AS detached,
    count(*) FILTER (NOT goes) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT user_gone) AS users_after
FROM unnest(['shop_users', 'experiment_assignments', 'shop_sessions', 'shop_events', 'shop_orders'])
    AS listed(table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name
