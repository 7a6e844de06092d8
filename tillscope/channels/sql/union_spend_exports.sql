SELECT campaign_id, spend_date, channel, cost,
    count(*) AS n_rows, count(DISTINCT export_name) AS n_exports
FROM ad_spend
GROUP BY ALL
