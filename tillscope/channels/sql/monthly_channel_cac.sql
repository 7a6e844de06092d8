WITH ledger AS (
    SELECT DISTINCT campaign_id, spend_date, channel, cost FROM ad_spend
), spend AS (
    SELECT date_trunc('month', spend_date)::DATE AS month, channel, sum(cost)::DECIMAL(20, 2) AS cost
    FROM ledger
    WHERE cost IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT month, channel, cost, count(*) AS users, (cost * 100)::HUGEINT / (users * 100) AS cac
    FROM spend
    JOIN shop_users ON acquisition_channel = channel AND date_trunc('month', signup_date) = month
    GROUP BY month, channel, cost
)
SELECT m.*, dense_rank() OVER (PARTITION BY m.month ORDER BY m.cac) AS cac_rank, p.cac AS previous_cac
FROM months m
LEFT JOIN months p ON p.channel = m.channel AND p.month + INTERVAL 1 MONTH = m.month
