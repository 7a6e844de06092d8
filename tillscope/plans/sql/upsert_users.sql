WITH winners AS (
    SELECT *
    FROM user_feed
    WHERE user_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC
    ) = 1
)
SELECT * FROM shop_users ANTI JOIN winners USING (user_id)
UNION ALL
SELECT user_id, signup_at::DATE, state, device_type, acquisition_channel
FROM winners
WHERE change_type = 'upsert'
