-- Activity per state. Spark runs this statement as it stands. Each table is summed up per user
-- first, so that no join multiplies rows and a shared login weighs no more than any account.
WITH assigned AS (
    SELECT DISTINCT user_id FROM experiment_assignments
), visits AS (
    SELECT user_id, count(*) AS sessions FROM shop_sessions GROUP BY user_id
), adds AS (
    SELECT user_id, product_id, count(DISTINCT event_id) AS events
    FROM shop_events
    WHERE event_type = 'add_to_cart'
    GROUP BY user_id, product_id
), carts AS (
    SELECT e.user_id, sum(e.events) AS regulated_adds
    FROM adds AS e
    JOIN shop_products AS p ON p.product_id = e.product_id
    WHERE p.requires_ffl
    GROUP BY e.user_id
), booked AS (
    SELECT user_id, count(*) AS orders, sum(revenue) AS revenue FROM shop_orders GROUP BY user_id
)
SELECT u.state,
    count(*) AS users,
    count(a.user_id) AS assigned_users,
    CAST(coalesce(sum(v.sessions), 0) AS BIGINT) AS sessions,
    CAST(coalesce(sum(c.regulated_adds), 0) AS BIGINT) AS regulated_adds,
    CAST(coalesce(sum(b.orders), 0) AS BIGINT) AS orders,
    CAST(sum(b.revenue) AS DECIMAL(20, 2)) AS revenue
FROM shop_users AS u
LEFT JOIN assigned AS a ON a.user_id = u.user_id
LEFT JOIN visits AS v ON v.user_id = u.user_id
LEFT JOIN carts AS c ON c.user_id = u.user_id
LEFT JOIN booked AS b ON b.user_id = u.user_id
GROUP BY u.state
