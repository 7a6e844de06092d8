SELECT acquisition_channel, count(*) AS users FROM shop_users GROUP BY ALL
