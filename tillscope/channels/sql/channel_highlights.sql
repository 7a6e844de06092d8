WITH budget(acquisition_channel, cost) AS (
    VALUES ('paid_search', 2000::BIGINT), ('organic', 500), ('email', 300), ('social', 800)
), report AS (
    SELECT acquisition_channel, cost, count(DISTINCT user_id) AS users, cost / users AS cac,
        dense_rank() OVER (ORDER BY cac) AS cac_rank,
        sum(revenue)::DECIMAL(20, 2) AS total_revenue,
        (total_revenue - cost)::DECIMAL(20, 2) AS profit
    FROM budget JOIN shop_users USING (acquisition_channel) LEFT JOIN shop_orders USING (user_id)
    GROUP BY acquisition_channel, cost
)
(SELECT 'best_cac' AS highlight, acquisition_channel, cac AS value
 FROM report ORDER BY cac, acquisition_channel LIMIT 1)
UNION ALL
(SELECT 'worst_cac', acquisition_channel, cac
 FROM report ORDER BY cac DESC, acquisition_channel DESC LIMIT 1)
UNION ALL
(SELECT 'top_profit', acquisition_channel, profit
 FROM report WHERE profit IS NOT NULL ORDER BY profit DESC, acquisition_channel LIMIT 1)
UNION ALL
(SELECT 'top_revenue', acquisition_channel, total_revenue
 FROM report WHERE total_revenue IS NOT NULL ORDER BY total_revenue DESC, acquisition_channel LIMIT 1)
