WITH channels AS (
    SELECT acquisition_channel, unnest([1, 2, 5, 10]) AS lift_percent,
        count(DISTINCT u.user_id) AS users, count(DISTINCT o.user_id) AS buyers
    FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
    GROUP BY acquisition_channel
), rates AS (
    SELECT *, buyers / users AS p, buyers * (100 + lift_percent) / (100 * users) AS q FROM channels
)
SELECT acquisition_channel, lift_percent, users, buyers, p AS baseline_rate,
    CASE WHEN p > 0 AND q <= 1
        THEN pow(1.959964 + 0.841621, 2) * (p * (1 - p) + q * (1 - q)) / pow(q - p, 2)
    END AS users_per_arm
FROM rates
