WITH members AS (
    SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY acquisition_channel, cohort_week) AS users
    FROM shop_users
)
SELECT acquisition_channel, cohort_week,
    ((session_start::DATE - signup_date) // 7)::INTEGER AS week_number,
    users, count(DISTINCT user_id) AS active_users, active_users / users AS retention
FROM members JOIN shop_sessions USING (user_id)
WHERE session_start >= signup_date
GROUP BY 1, 2, 3, 4
