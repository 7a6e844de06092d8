WITH ledger AS (
    SELECT DISTINCT campaign_id, spend_date, channel, cost FROM ad_spend
), spend AS (
    SELECT channel, sum(cost) AS spent FROM ledger GROUP BY ALL
), sales AS (
    SELECT acquisition_channel AS channel, count(*) AS n, sum(price) AS sold, sum(cost) AS paid
    FROM (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase')
    JOIN shop_users USING (user_id)
    JOIN shop_products USING (product_id)
    WHERE price IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
)
SELECT channel, coalesce(n, 0) AS purchases,
    coalesce(sold, 0)::DECIMAL(20, 2) AS list_revenue,
    coalesce(paid, 0)::DECIMAL(20, 2) AS goods_cost,
    coalesce(spent, 0)::DECIMAL(20, 2) AS marketing_cost,
    (list_revenue - goods_cost - marketing_cost)::DECIMAL(20, 2) AS net_margin,
    list_revenue::DOUBLE / nullif(marketing_cost, 0) AS return_on_spend
FROM sales FULL JOIN spend USING (channel)
WHERE channel IS NOT NULL
