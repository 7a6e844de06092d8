WITH steps AS (
    SELECT *
    FROM shop_events
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN
        ('view_product', 'add_to_cart', 'remove_from_cart', 'ffl_submitted', 'purchase')
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id)
), paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_timestamp, event_id) AS path
    FROM steps
    GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS position,
    path, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
QUALIFY position <= 50
