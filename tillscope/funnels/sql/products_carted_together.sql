WITH items AS (
    SELECT DISTINCT session_id, product_id FROM shop_events JOIN shop_products USING (product_id)
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS carts FROM items
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS together,
        a.carts AS product_carts, b.carts AS partner_carts
    FROM counted a JOIN counted b USING (session_id)
    WHERE a.product_id <> b.product_id GROUP BY ALL HAVING together >= 2
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id)::INTEGER AS "position",
    partner_id, together, product_carts, partner_carts, together / product_carts AS confidence,
    confidence / (partner_carts / (SELECT count(DISTINCT session_id) FROM items)) AS lift
FROM pairs QUALIFY "position" <= 5
