SELECT feed_id, user_id, signup_at::DATE AS signup_date, state, device_type, acquisition_channel,
    CASE
        WHEN user_id IS NULL THEN 'user_id'
        WHEN length(state) > 10 THEN 'state'
        WHEN length(device_type) > 20 THEN 'device_type'
        WHEN length(acquisition_channel) > 50 THEN 'acquisition_channel'
    END AS failed_column
FROM user_feed
WHERE change_type = 'upsert'
