WITH budget(acquisition_channel, cost) AS (
    VALUES ('paid_search', 2000::BIGINT), ('organic', 500), ('email', 300), ('social', 800)
)
SELECT acquisition_channel, cost, count(*) AS users, cost / count(*) AS cac
FROM budget JOIN shop_users USING (acquisition_channel)
GROUP BY acquisition_channel, cost
