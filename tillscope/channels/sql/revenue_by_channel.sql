SELECT acquisition_channel, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM shop_orders JOIN shop_users USING (user_id)
GROUP BY ALL
