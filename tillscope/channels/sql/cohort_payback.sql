WITH ledger AS (
    SELECT DISTINCT campaign_id, spend_date, channel, cost FROM ad_spend
), members AS (
    SELECT user_id, acquisition_channel, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY acquisition_channel, cohort_month) AS users
    FROM shop_users
    WHERE acquisition_channel IS NOT NULL AND signup_date IS NOT NULL
), ages AS (
    SELECT acquisition_channel, cohort_month,
        greatest(date_diff('month', cohort_month, order_timestamp::DATE), 0)::INTEGER AS age_months,
        users, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM members JOIN shop_orders USING (user_id)
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY acquisition_channel, cohort_month ORDER BY age_months)
            ::DECIMAL(20, 2) AS cumulative_revenue,
        cumulative_revenue::DOUBLE / users AS value_per_user,
        (SELECT sum(cost)::DECIMAL(20, 2) FROM ledger
         WHERE channel = acquisition_channel AND date_trunc('month', spend_date) = cohort_month) AS cost
    FROM ages
)
SELECT *, cumulative_revenue >= cost AS paid_back FROM totals
