WITH recorded AS (
    FROM shop_orders UNION BY NAME FROM order_feed WHERE order_id IS NOT NULL
), versions AS (
    SELECT *, greatest(changed_at, coalesce(
        min(order_timestamp) FILTER (feed_id IS NULL) OVER whole,
        min(order_timestamp) OVER whole, min(changed_at) OVER whole, '0001-01-01')) AS valid_from
    FROM recorded WINDOW whole AS (PARTITION BY order_id)
)
SELECT order_id, row_number() OVER in_turn AS version, order_status, revenue, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, lead(order_id) OVER in_turn IS NULL AS is_current
FROM versions
WINDOW in_turn AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, feed_id NULLS FIRST)
