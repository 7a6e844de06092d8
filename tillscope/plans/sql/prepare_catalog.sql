WITH typed AS (
    SELECT * REPLACE (
            try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
            try_cast(cost::VARCHAR AS DECIMAL(10, 2)) AS cost
        ),
        coalesce(product_type IN ('handgun', 'rifle'), false) AS requires_ffl,
        CASE
            WHEN product_id IS NULL THEN 'null_key'
            WHEN length(caliber) > 20 OR length(product_type) > 50 OR length(manufacturer) > 50
                THEN 'too_long'
            -- NaN is told by its text, because DuckDB can optimise isnan() on Parquet to false.
            WHEN price::VARCHAR NOT LIKE '%nan' AND abs(price) >= 99999999.995
                OR cost::VARCHAR NOT LIKE '%nan' AND abs(cost) >= 99999999.995 THEN 'out_of_range'
        END AS reject_reason
    FROM catalog_feed
)
SELECT feed_id, product_id, product_type, caliber, manufacturer, requires_ffl, price, cost,
    reject_reason
FROM typed
